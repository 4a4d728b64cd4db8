"""License detection from a file's own text or its nearest ancestor license file, in pure Spark SQL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.llm.license_templates import TEMPLATES
from lanewise.operators.combine import join_skewed_lookup
from lanewise.sources.scratch import materialize, release

# Matches files that declare the license for their directory, such as LICENSE.txt or COPYING.
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)(-[\w.-]+|\.(txt|md|rst|lesser))?$"
)
# A line is a license header candidate if more than this fraction of its terms is in the template vocabulary.
MIN_KNOWN_SHARE = 0.5
# A term is a run of letters or a number, including dotted versions such as 2.0.
_TERM_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+){0,3}"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``path``, the detected ``license``, ``cosine``, ``origin`` and ``stated_in`` for each file.

    Passages of ``text`` are compared with ``templates``, (license id, text) pairs, by TF-IDF cosine similarity.
    A passage is the full text of a license file or, in any file, a line or run of consecutive lines made up
    mostly of template terms. Among matches that reach ``min_cosine``, the one with the highest matched
    weight is selected, with ties broken by license name.

    A file with no license of its own inherits from the nearest recognized license file in its directory or
    an ancestor. ``origin`` is ``own``, ``inherited`` or ``none``, and ``stated_in`` is the path of the matched
    file. If no license is found, ``license``, ``cosine`` and ``stated_in`` are null.

    A file with null or empty text can still inherit a license. A row with a null path neither inherits nor
    propagates one. Duplicate rows each get the same result, and null ids are preserved. Other columns are
    ignored, and empty input returns no rows.
    """
    path = F.col("path").cast("string")
    text = F.col("text").cast("string")
    file_key = F.struct("doc_id", path.alias("path"), F.xxhash64(text).alias("version"))
    keyed_files = files.select(file_key.alias("file"), text.alias("text"))
    template_vectors = materialize(
        _build_template_vectors(files.sparkSession, templates), "templates"
    )
    declared = materialize(
        _find_best_matches(
            _count_passage_terms(keyed_files, template_vectors),
            template_vectors,
            len(templates),
            min_cosine,
        ),
        "licenses",
    )
    release(template_vectors)

    inherited = materialize(
        _inherit_licenses(
            files.select(_split_directory(path).alias("directory")).distinct(), declared
        ),
        "inherited",
    )
    resolved = F.coalesce("own", "inherited")
    origin = (
        F.when(F.col("own").isNotNull(), "own")
        .when(F.col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return (
        keyed_files.select(
            "file", _split_directory(F.col("file.path")).alias("directory")
        )
        .join(declared, "file", "left")
        .join(inherited, "directory", "left")
        .select(
            "file.doc_id",
            "file.path",
            resolved["license"].alias("license"),
            resolved["cosine"].alias("cosine"),
            origin.alias("origin"),
            resolved["stated_in"].alias("stated_in"),
        )
    )


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")),
        F.lit(_TERM_PATTERN),
        0,
    )


def _split_directory(path: Column) -> Column:
    """Split a file's parent directory into path segments, dropping empty and ``.`` segments."""
    segments = F.split(F.regexp_replace(path, "[^/]*$", ""), "/")
    return F.array_remove(F.array_remove(segments, ""), ".")


def _idf(doc_freq: Column, num_templates: int) -> Column:
    return F.log((1 + num_templates) / (1 + doc_freq)) + 1


def _tf_idf(idf: Column) -> Column:
    return (1 + F.log("count")) * idf


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build sparse, L2-normalized TF-IDF vectors as (``term``, ``idf``, ``template``, ``license``, ``unit``) rows."""
    license_ids, texts = (F.lit(list(column)) for column in zip(*templates))
    template_rows = spark.range(1).select(F.posexplode(texts).alias("template", "text"))
    term_counts = (
        template_rows.select(
            "template", F.explode(_extract_terms(F.col("text"))).alias("term")
        )
        .groupBy("template", "term")
        .count()
    )
    weight = _tf_idf(F.col("idf"))
    return (
        term_counts.withColumn(
            "idf", _idf(F.count("*").over(Window.partitionBy("term")), len(templates))
        )
        .withColumn(
            "unit",
            weight
            / F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template"))),
        )
        .select(
            "term",
            "idf",
            "template",
            F.get(license_ids, F.col("template")).alias("license"),
            "unit",
        )
        .coalesce(1)
    )


def _count_passage_terms(
    keyed_files: DataFrame, template_vectors: DataFrame
) -> DataFrame:
    """Count each ``term`` per ``file`` and ``passage``. Passage 0 is the whole file, n > 0 a line, n < 0 a run of lines."""
    vocabulary = [
        row.term for row in template_vectors.select("term").distinct().collect()
    ]
    lines_with_terms = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(_TERM_PATTERN)
    )
    known_term_count = F.size(F.filter("terms", lambda term: term.isin(vocabulary)))
    lines = (
        keyed_files.select(
            "file",
            F.col("file.path").rlike(LICENSE_FILE_PATTERN).alias("whole"),
            F.posexplode(lines_with_terms),
        )
        # The explode blocks predicate pushdown, so the filter below does not tokenize the line again.
        .select(
            "file",
            "whole",
            "pos",
            F.explode(F.array(_extract_terms(F.col("col")))).alias("terms"),
        )
        .withColumn("likely", known_term_count > MIN_KNOWN_SHARE * F.size("terms"))
        .where("whole OR likely")
        .distinct()
    )
    run_id = (
        F.count_if("likely").over(Window.partitionBy("file").orderBy("pos"))
        - F.col("pos")
        - 2
    )
    passage_ids = F.expr(
        "array(if(whole, 0, NULL), if(likely, pos + 1, NULL), if(likely, run, NULL))"
    )
    return (
        lines.withColumn("run", run_id)
        .select(
            "file", "terms", F.explode(F.array_compact(passage_ids)).alias("passage")
        )
        .select("file", "passage", F.explode("terms").alias("term"))
        .groupBy("file", "passage", "term")
        .count()
    )


def _find_best_matches(
    passages: DataFrame,
    template_vectors: DataFrame,
    num_templates: int,
    min_cosine: float,
) -> DataFrame:
    """Return the best match (``own``) for each ``file`` that declares a license. Only template data is broadcast.

    Passages are pruned before the template join using an upper bound on their cosine similarity,
    computed from each term's maximum weight across all templates.
    """
    term_stats = template_vectors.groupBy("term", "idf").agg(
        F.max("unit").alias("greatest")
    )
    weight = _tf_idf(F.coalesce("idf", _idf(F.lit(0), num_templates)))
    passage_window = Window.partitionBy("file", "passage")
    cosine = F.round(F.col("matched") / F.col("norm"), 9)
    match = F.struct(
        (-F.round("matched", 9)).alias("rank"),
        "license",
        cosine.alias("cosine"),
        F.col("file.path").alias("stated_in"),
    )
    return (
        passages.join(F.broadcast(term_stats), "term", "left")
        .withColumn("norm", F.sqrt(F.sum(weight * weight).over(passage_window)))
        .withColumn("at_most", F.sum(weight * F.col("greatest")).over(passage_window))
        .where(F.round(F.col("at_most") / F.col("norm"), 9) >= min_cosine)
        .select("file", "passage", "norm", "term", weight.alias("weight"))
        .join(F.broadcast(template_vectors), "term")
        .groupBy("file", "passage", "norm", "template", "license")
        .agg(F.sum(F.col("weight") * F.col("unit")).alias("matched"))
        .where(cosine >= min_cosine)
        .groupBy("file")
        .agg(F.min(match).alias("own"))
    )


def _inherit_licenses(directories: DataFrame, declared: DataFrame) -> DataFrame:
    """Resolve the ``inherited`` license for each ``directory`` from the nearest license file in or above it."""
    directory_licenses = (
        declared.where(F.col("file.path").rlike(LICENSE_FILE_PATTERN))
        .groupBy(_split_directory(F.col("file.path")).alias("ancestor"))
        .agg(F.min("own").alias("offer"))
    )
    ancestors = (
        directories.where("directory IS NOT NULL")
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, F.col("depth")))
    )
    ancestor_licenses = join_skewed_lookup(
        ancestors, directory_licenses, "ancestor", "inner"
    )
    return ancestor_licenses.groupBy("directory").agg(
        F.max_by("offer", "depth").alias("inherited")
    )
