"""Join decisions computed on narrow projections back to the full documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from gatelag.llm.shuffles import has_duplicates, join_skewed
from gatelag.operators.frames import aggregate, with_columns
from gatelag.operators.ranking import get_top_rows
from gatelag.sources.workspace import checkpoint

TEXT = "coalesce(text, '')"
TEXT_BYTES = f"CAST({TEXT} AS BINARY)"

# Maximum number of duplicates of a row that are joined to their decisions in a single task.
_MAX_LISTED_DUPLICATES = 64


def row_key(*columns: str) -> str:
    """Return SQL for the `row_key` join key: `doc_id` plus a hash of `text` and `columns`.

    Unlike the id alone, this key works for null ids and for ids shared by different texts.
    """
    return f"struct(doc_id, xxhash64({', '.join(['text', *columns])}) AS content) AS row_key"


def with_occurrence_number(df: DataFrame) -> DataFrame:
    """Checkpoint the input and add a 1-based `occurrence` number within each `row_key`.

    The pair identifies a row regardless of input partitioning, so hashing it distributes duplicates
    as evenly as distinct rows. Duplicates are numbered within each input partition, then offset by
    their count in the preceding partitions.
    """
    origin_cols = {
        "_task": "spark_partition_id()",
        "_arrival": "monotonically_increasing_id()",
    }
    checkpointed = checkpoint(with_columns(df, **origin_cols))
    group_cols = ["row_key", "_task"]
    if not has_duplicates(checkpointed, "row_key"):
        return with_columns(checkpointed, occurrence="1L").drop(*origin_cols)
    offset_expr = "sum(n) OVER (PARTITION BY row_key ORDER BY _task) - n AS _before"
    offsets = aggregate(checkpointed, group_cols, n="count(*)").selectExpr(
        *group_cols, offset_expr
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY row_key, _task ORDER BY _arrival)"
    )
    joined = checkpointed.join(offsets.hint("merge"), group_cols)
    numbered = with_columns(joined, occurrence=f"_before + {row_number_expr}")
    return checkpoint(numbered.drop(*origin_cols, "_before"))


def join_decisions(
    documents: DataFrame, key_expr: str, decisions: DataFrame, decision_expr: str
) -> DataFrame:
    """Join each document to one of `decisions`, which has a row per (`row_key`, `occurrence`).

    Returns `decision` and a `document` struct, which avoids column name collisions. Texts are
    shuffled once, except for heavily duplicated rows, which are first numbered across partitions.
    """
    keyed = _keyed(documents, key_expr)
    keyed_decisions = checkpoint(
        decisions.selectExpr("row_key", "occurrence", f"{decision_expr} AS decision")
    )
    hot_keys = keyed_decisions.filter(f"occurrence = {_MAX_LISTED_DUPLICATES + 1}")
    if hot_keys.count() == 0:
        return _join_by_occurrence(keyed, keyed_decisions)

    hot_key_flags = hot_keys.selectExpr("row_key", "true AS crowded")
    keyed, keyed_decisions = (
        join_skewed(df, hot_key_flags, ["row_key"], "left")
        for df in (keyed, keyed_decisions)
    )
    regular_rows = _join_by_occurrence(
        keyed.filter("crowded IS NULL"), keyed_decisions.filter("crowded IS NULL")
    )
    numbered = with_occurrence_number(keyed.filter("crowded"))
    hot_key_rows = numbered.join(
        keyed_decisions.filter("crowded"), ["row_key", "occurrence"]
    )
    return regular_rows.union(hot_key_rows.select("document", "decision"))


def select_by_row_key(documents: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full document for each `row_key` in `selected_keys`, which must be distinct.

    Duplicates are dropped within each task before the shuffle.
    """
    deduplicated = get_top_rows(
        _keyed(documents, row_key()), ["row_key"], ["row_key"], 1, "turn"
    )
    # Use an inner join because Catalyst would push a semi-join below the deduplication.
    return deduplicated.join(selected_keys.select("row_key"), "row_key").select(
        "document.*"
    )


def _keyed(documents: DataFrame, key_expr: str) -> DataFrame:
    return documents.select(struct("*").alias("document"), expr(key_expr))


def _join_by_occurrence(keyed: DataFrame, keyed_decisions: DataFrame) -> DataFrame:
    decision_lists = aggregate(
        keyed_decisions, ["row_key"], choices="sort_array(collect_list(decision))"
    )
    index_expr = "row_number() OVER (PARTITION BY row_key ORDER BY row_key) - 1"
    return keyed.join(decision_lists, "row_key").selectExpr(
        "document", f"get(choices, {index_expr}) AS decision"
    )
