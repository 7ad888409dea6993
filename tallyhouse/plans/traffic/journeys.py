"""Visit sessionization and page path analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.numbers import sum_counts
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import previous_value, ordered_scan, sum_before
from tallyhouse.operators.visits import (
    VIEW_ORDER,
    is_entry,
    filter_valid_views,
    with_visit_ids,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

_VISIT_KEYS = ["mid", "visit"]


def summarize_visits(page_log: DataFrame) -> DataFrame:
    """Return one row per visit with its landing and exit pages, user, view count and dwell time."""
    sort_key = struct(*VIEW_ORDER)
    visits = (
        with_visit_ids(filter_valid_views(page_log))
        .groupBy(*_VISIT_KEYS)
        .agg(
            F.min(struct(*VIEW_ORDER, "page_id", "channel")).alias("first"),
            F.max(struct(*VIEW_ORDER, "page_id")).alias("last"),
            min_by("user_id", when(col("user_id").isNotNull(), sort_key)).alias(
                "user_id"
            ),
            count("*").alias("n_views"),
            sum_counts(when(col("dwell_ms") > 0, col("dwell_ms"))).alias("dwell_ms"),
        )
    )
    return visits.select(
        col("first.seq").alias("first_seq"),
        "mid",
        "user_id",
        "first.channel",
        col("first.ts").alias("start_ts"),
        col("last.ts").alias("end_ts"),
        col("first.page_id").alias("landing_page"),
        col("last.page_id").alias("exit_page"),
        "n_views",
        "dwell_ms",
    )


def find_top_paths(
    page_log: DataFrame, top_n: int = 100, long_visit: int = 10_000
) -> DataFrame:
    """Return the ``top_n`` most common full visit paths, collapsing consecutive repeats of a page.

    A crawler's visit can be too large for one task. Identical paths have the same length, so the
    path of a visit with more than ``long_visit`` steps is built only if enough visits share its
    length for it to reach the top N. Its steps are then sorted in chunks of that size across many
    tasks, and only the resulting path strings are combined in one task.
    """
    views = filter_valid_views(page_log).withColumn(
        "page", coalesce("page_id", lit("?"))
    )
    sessionized = with_visit_ids(views, page_before=previous_value(col("page")))
    is_new_step = is_entry() | ~col("page").eqNullSafe(col("page_before"))
    steps = materialize(
        sessionized.filter(is_new_step).select(*_VISIT_KEYS, *VIEW_ORDER, "page"),
        "visit-steps",
    )
    visit_lengths = steps.groupBy(*_VISIT_KEYS).agg(count("*").alias("n_steps"))
    n_visits, max_steps = visit_lengths.agg(count("*"), F.max("n_steps")).first()

    def select_top_paths(paths: DataFrame) -> DataFrame:
        return paths.orderBy(desc("n_visits"), "page_path").limit(top_n)

    if n_visits and max_steps > long_visit:
        long_visits = materialize(
            visit_lengths.filter(col("n_steps") > long_visit), "long-visits"
        )
        top_short_paths = materialize(
            select_top_paths(
                _count_paths(_filter_steps_by_visits(steps, long_visits, "anti"))
            ),
            "visit-paths",
        )
        n_top_paths, min_visits = top_short_paths.agg(
            count("*"), F.min("n_visits")
        ).first()
        visit_threshold = min_visits if n_top_paths == top_n else 0
        candidate_lengths = (
            long_visits.groupBy("n_steps")
            .count()
            .filter(col("count") >= visit_threshold)
        )
        candidate_visits = long_visits.join(candidate_lengths, "n_steps", "semi")
        chunks = _chunk_steps(
            _filter_steps_by_visits(steps, candidate_visits, "semi"), long_visit
        )
        paths = top_short_paths.union(_count_paths(chunks, ["piece"]))
    else:
        paths = _count_paths(steps)

    # At most ``top_n`` rows remain, so they can be ranked in a single array.
    sorted_paths = sort_array(
        collect_list(struct(-col("n_visits"), "page_path", "n_visits"))
    )
    ranked = select_top_paths(paths).select(
        posexplode(sorted_paths).alias("index", "path")
    )
    return ranked.select(
        (col("index") + 1).alias("place"),
        "path.page_path",
        "path.n_visits",
        (col("path.n_visits") / n_visits).alias("share"),
    )


def _filter_steps_by_visits(steps: DataFrame, visits: DataFrame, how: str) -> DataFrame:
    join_keys = visits.select(struct(*_VISIT_KEYS).alias("listed"))
    return skew_join(
        steps.withColumn("listed", struct(*_VISIT_KEYS)), join_keys, ["listed"], how
    )


def _chunk_steps(steps: DataFrame, chunk_size: int) -> DataFrame:
    """Split each visit into chunks numbered by ``piece``, with each chunk's subpath in ``page``."""
    steps = materialize(steps, "long-visit-steps")
    numbered = ordered_scan(steps, _VISIT_KEYS, VIEW_ORDER, number=sum_before(lit(1)))
    chunk_id = floor(col("number") / chunk_size).alias("piece")
    return numbered.groupBy(*_VISIT_KEYS, chunk_id).agg(
        _page_path_expr(VIEW_ORDER).alias("page")
    )


def _page_path_expr(order_by: Sequence[str]) -> Column:
    return array_join(sort_array(collect_list(struct(*order_by, "page")))["page"], ">")


def _count_paths(steps: DataFrame, order_by: Sequence[str] = VIEW_ORDER) -> DataFrame:
    paths = steps.groupBy(*_VISIT_KEYS).agg(
        _page_path_expr(order_by).alias("page_path")
    )
    return paths.groupBy("page_path").agg(count("*").alias("n_visits"))


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the visits in ``dwd_page_log``."""
    return summarize_visits(read_table(spark, data_dir, "dwd_page_log"))


def top_visit_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common visit paths in ``dwd_page_log``."""
    return find_top_paths(read_table(spark, data_dir, "dwd_page_log"))
