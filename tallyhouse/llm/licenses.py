"""Detect each file's licence from its own notice or the nearest licence file in its ancestry.

Candidate passages are matched against licence templates by TF-IDF cosine similarity. Vectors are
stored as sparse ``(passage, term)`` rows, so the dot product is a join on term. Passages are
deduplicated, so a shared header is scored only once. Uses only built-in expressions and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    get,
    inline,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.corpus import join_on_key, prepare, text_or_empty
from tallyhouse.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    UNRECOGNISED,
    load_license_texts,
)
from tallyhouse.llm.workspace import (
    Workspace,
    broadcast_if_small,
    materialize_result,
    workspace,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.rows import evaluate_once, union_all

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[\w.-]+)?(\.(md|rst|txt))?$"
)
# Consecutive comment lines. Possessive quantifiers avoid a Java stack overflow on long blocks.
_COMMENT_BLOCK_PATTERN = r"(?dm)(?:^[ \t]*+(?:#|//|/?\*|--|;)[^\n]*+\n?+)++"
_WORD_PATTERN = r"[\p{L}\p{N}]+(\.\p{N}+)?"
# Out-of-vocabulary terms, such as names and years, get the IDF of a term found in every template.
_UNKNOWN_TERM_WEIGHT = 1.0
_SIMILARITY_DIGITS = 6
# Fraction of files sampled to estimate word frequencies. Affects performance only, not results.
_PROBE_FRACTION = 0.01
# Maximum keywords to inline in the query plan. Above this, every passage is scored.
_MAX_KEY_WORDS = 50_000


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.7
) -> DataFrame:
    """Detect the licence of each file, given its ``path`` and ``text``.

    Scores every line, paragraph and comment block that could reach ``min_similarity``, anywhere in
    the file. Licence files (``LICENSE``, ``COPYING.txt`` and so on) are also scored as a whole.
    ``templates`` has ``license`` and ``text`` columns. It defaults to the notices, full texts and
    SPDX tags of common licences, with ``NOASSERTION`` for unrecognised tags. Term weights come from
    the templates, so a file's match does not depend on other files. The highest similarity wins,
    with ties broken by name, except that a licence grant takes precedence over "all rights
    reserved", which often just precedes one.

    Adds ``declared_license`` and its ``similarity``; ``inherited_license`` and its
    ``license_file``, the nearest in the file's directory or an ancestor; and ``license``, the first
    non-null of the two. Existing columns with these names are replaced. An unrecognised licence
    file propagates ``NOASSERTION`` and overrides those further up. Null or empty texts have no
    declared licence, and null paths have no inherited licence. Rows with duplicate paths are each
    matched on their own text.
    """
    spark = prepare(files.sparkSession)
    template_dfs = [templates]
    if templates is None:
        # Index separately, as the many common words in full texts would skew weights for notices.
        template_dfs = [
            _create_template_df(spark, rows)
            for rows in (TEMPLATES, load_license_texts())
        ]
    key = struct("path", xxhash64(text_or_empty()).alias("content"))
    texts = files.select(key.alias("key"), text_or_empty().alias("text"))
    with workspace(spark, "licenses") as ws:
        indexes = [
            ws.store(_build_template_index(template_df)) for template_df in template_dfs
        ]
        keywords = _select_keywords(union_all(indexes), texts, min_similarity)
        passages = ws.store(_extract_candidate_passages(texts, keywords))
        matches = union_all(
            _find_best_matches(passages, index, min_similarity) for index in indexes
        )
        best_matches = (
            skew_join(passages.drop("text"), matches, ["passage"])
            .groupBy("key")
            .agg(_best_match_agg())
        )
        declared = materialize_result(
            best_matches.select(
                "key", col("best.license").alias("declared_license"), "best.similarity"
            ),
            "declared-licenses",
        )
    inherited = materialize_result(
        _inherit_directory_licenses(files.select("path"), declared),
        "inherited-licenses",
    )
    annotated = join_on_key(
        join_on_key(files, declared, key), inherited, _directory(col("path"))
    )
    return annotated.withColumn(
        "license", coalesce("declared_license", "inherited_license")
    )


def _create_template_df(
    spark: SparkSession, rows: Sequence[tuple[str, str]]
) -> DataFrame:
    license_ids, texts = (lit(list(column)) for column in zip(*rows, strict=True))
    return spark.tvf.inline(arrays_zip(license_ids, texts)).toDF("license", "text")


def _select_keywords(
    index: DataFrame, files: DataFrame, min_similarity: float
) -> DataFrame:
    """Return prefilter keywords in a ``word`` column. Every matching passage has at least one.

    Cosine similarity is bounded by the norm of the template's unit vector restricted to the terms
    in the passage (Cauchy-Schwarz). A word's ``reach`` is the norm over terms built from that word
    and more frequent ones. The rarest word shared by a passage and a template therefore has a
    ``reach`` of at least their similarity. The bound holds for any word ordering; ordering by
    frequency prunes the most passages.
    """
    term_words = index.select("term", explode(split("term", " ")).alias("word"))
    sampled_files = files.sample(_PROBE_FRACTION, seed=0)
    word_counts = (
        sampled_files.select(explode(_extract_words(lower("text"))).alias("word"))
        .groupBy("word")
        .count()
    )
    rarity = struct(-zeroifnull("count"), length("word"), "word")
    rarest_words = (
        term_words.join(word_counts, "word", "left")
        .groupBy("term")
        .agg(F.max(rarity).alias("rarest"))
    )
    weight = col("weight")
    rarity_window = Window.partitionBy("template").orderBy("rarest")
    return (
        index.join(rarest_words, "term")
        .select("rarest", inline("postings"))
        .withColumn("reach", sqrt(F.sum(weight * weight).over(rarity_window)))
        .filter(col("reach") >= min_similarity - 10**-_SIMILARITY_DIGITS)
        .select("rarest.word")
        .distinct()
    )


def _extract_candidate_passages(files: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return the lowercased ``text`` of each candidate notice, with its hash as ``passage``."""
    keyword_list = [row.word for row in keywords.take(_MAX_KEY_WORDS + 1)]

    def may_match(text: Column) -> Column:
        if len(keyword_list) > _MAX_KEY_WORDS:
            return lit(True)
        return exists(_extract_words(text), lambda word: word.isin(keyword_list))

    lowered = col("lowered")
    is_license_file = col("key.path").rlike(_LICENSE_FILE_PATTERN)
    # A line without letters or digits, such as an empty comment, ends a paragraph.
    paragraphs = split(lowered, r"\n[^\p{L}\p{N}\n]*\n")
    comments = regexp_extract_all(lowered, lit(_COMMENT_BLOCK_PATTERN), 0)
    passages = concat(split(lowered, r"\n"), paragraphs, comments)
    full_text = when(is_license_file, array(lowered)).otherwise(array())
    return (
        evaluate_once(files, lowered=lower("text"))
        .filter(may_match(lowered))
        .select(
            "key",
            explode(array_union(F.filter(passages, may_match), full_text)).alias(
                "text"
            ),
        )
        .withColumn("passage", unhex(md5("text")))
    )


def _extract_words(lowered: Column) -> Column:
    return regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)


def _compute_term_frequencies(texts: DataFrame, *ids: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram in each text."""
    words = col("words")
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    return (
        evaluate_once(texts, words=_extract_words(lower("text")))
        .select(*ids, explode(concat(words, array_compact(bigrams))).alias("term"))
        .groupBy(*ids, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _build_template_index(templates: DataFrame) -> DataFrame:
    """Build an inverted index from ``term`` to its ``idf`` and L2-normalized template weights."""
    templates = templates.select("license", "text").dropna().distinct()
    keyed_templates = templates.withColumn("template", xxhash64("license", "text"))
    doc_freq = count("*").over(Window.partitionBy("term"))
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return (
        _compute_term_frequencies(keyed_templates, "template", "license")
        .withColumn("idf", 1 + log((1 + templates.count()) / (1 + doc_freq)))
        .withColumn("weight", weight / norm)
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "license", "weight")).alias("postings"))
    )


def _find_best_matches(
    passages: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``license`` and ``similarity`` for each passage that meets the threshold."""
    passage_weight = col("tf") * coalesce("idf", lit(_UNKNOWN_TERM_WEIGHT))
    dot_product = col("product")
    # A posting with a null template gives the passage's dot product with itself: its squared norm.
    null_fields = [lit(None).alias(name) for name in ("template", "license")]
    self_posting = struct(*null_fields, passage_weight.alias("weight"))
    postings = concat(array(self_posting), coalesce("postings", array()))
    squared_norm = F.max(when(col("template").isNull(), dot_product)).over(
        Window.partitionBy("passage")
    )
    # Deduplication partitions by passage, so later steps do not need to shuffle the terms.
    return (
        _compute_term_frequencies(
            passages.drop("key").dropDuplicates(["passage"]), "passage"
        )
        .join(broadcast_if_small(index, index.count()), "term", "left")
        .select("passage", passage_weight.alias("own"), inline(postings))
        .groupBy("passage", "template", "license")
        .agg(F.sum(col("own") * col("weight")).alias("product"))
        .withColumn(
            "similarity", F.round(dot_product / sqrt(squared_norm), _SIMILARITY_DIGITS)
        )
        .dropna(subset="template")
        .filter(col("similarity") >= min_similarity)
        .groupBy("passage")
        .agg(_best_match_agg())
        .select("passage", "best.license", "best.similarity")
    )


def _best_match_agg(*extra_cols: str) -> Column:
    """Build an aggregate that selects the top ``license`` and ``similarity`` as struct ``best``."""
    license_id = col("license")
    similarity = col("similarity")
    sort_keys = (license_id.isNull(), license_id == ALL_RIGHTS_RESERVED, -similarity)
    return F.min(struct(*sort_keys, license_id, similarity, *extra_cols)).alias("best")


def _folders(path: Column) -> Column:
    parts = split(path, "/")
    return F.filter(
        F.slice(parts, 1, size(parts) - 1), lambda name: ~name.isin("", ".")
    )


def _directory(path: Column) -> Column:
    """Return a file's directory with a trailing slash, or an empty string for the root."""
    return array_join(array_append(_folders(path), ""), "/")


def _inherit_directory_licenses(paths: DataFrame, declared: DataFrame) -> DataFrame:
    """Find the nearest licence file at or above each directory ``key``, where one exists."""
    path = col("path")
    notices = declared.select(
        "key.path", col("declared_license").alias("license"), "similarity"
    )
    directory_licenses = (
        paths.filter(path.rlike(_LICENSE_FILE_PATTERN))
        .distinct()
        .join(notices, "path", "left")
        .groupBy(_directory(path).alias("ancestor"))
        .agg(_best_match_agg("path"))
    )
    folders = _folders(col("key"))
    ancestors = transform(
        sequence(lit(0), size(folders)),
        lambda depth: array_join(array_append(F.slice(folders, 1, depth), ""), "/"),
    )
    directories = paths.dropna().select(_directory(path).alias("key")).distinct()
    return (
        skew_join(
            directories.withColumn("ancestor", explode(ancestors)),
            directory_licenses,
            ["ancestor"],
        )
        .groupBy("key")
        .agg(max_by("best", length("ancestor")).alias("nearest"))
        .select(
            "key",
            coalesce("nearest.license", lit(UNRECOGNISED)).alias("inherited_license"),
            col("nearest.path").alias("license_file"),
        )
    )
