"""Synthetic documents for the tests."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gatelag.operators.frames import create_small_frame

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row_key document decision kept key size spans hits item_ids fingerprint root salt entry queue "
    "weight position positions choices variant text_id log_weight uniform node _salt _range "
    "odd.name"
).split()

# Small tables would otherwise be broadcast or coalesced into a single partition.
LARGE_INPUT_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SYLLABLES = "ka to mi ra sen lo ve du pé an or is ul ne shi bo".split()

Row = tuple[int | None, str | None] | tuple[int | None, str | None, str | None]


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random synthetic words, with short words recurring most often."""
    rng = random.Random(seed)
    lengths = rng.choices((1, 2, 3), k=num_words)
    return " ".join("".join(rng.choices(_SYLLABLES, k=length)) for length in lengths)


def make_edge_case_rows() -> list[Row]:
    """Return nulls, blanks, duplicate rows and ids, extreme ids, special characters, long text."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n"),
        (9003, "One"),
        (9004, "ÉCOLE  no break\x0bİ\x00nul\x1c😀 <|endoftext|> it's  x.\r\n"),
        (9005, generate_text(9005, 60)),
        (9005, generate_text(9005, 60)),
        (9006, generate_text(9006, 40)),
        (9006, generate_text(9007, 40)),
        (None, generate_text(9008, 50)),
        (None, generate_text(9005, 60)),
        (None, None, None),
        (-(2**63), generate_text(9009, 30), None),
        (2**63 - 2, generate_text(9010, 30)),
        (9011, generate_text(9011, 40_000)),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a DataFrame from (id, text) or (id, text, source) rows, adding CONFLICTING_COLUMNS."""
    records = [
        (
            doc_id,
            text,
            text and "en",
            *(source or ["web"]),
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    extra_columns = (lit(i).alias(name) for i, name in enumerate(CONFLICTING_COLUMNS))
    return (
        create_small_frame(spark, records, SCHEMA)
        .coalesce(3)
        .select("*", *extra_columns)
    )


def count_id_text_pairs(result_df: DataFrame, input_df: DataFrame) -> Counter:
    """Count (id, text) pairs, asserting that the schema and extra columns are preserved."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert all(row[5:] == tuple(range(len(CONFLICTING_COLUMNS))) for row in rows)
    return Counter(row[:2] for row in rows)
