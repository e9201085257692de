"""Bloom filter pre-filtering to avoid shuffling wide rows that cannot match a join."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from gatelag.functions.sql import column
from gatelag.operators.frames import BROADCAST_ROWS, aggregate, with_columns
from gatelag.sources.workspace import checkpoint

# The false positive rate climbs beyond about ten keys per cell. This does not affect correctness.
CELLS = BROADCAST_ROWS


def hash_keys(keys: Sequence[str]) -> str:
    """Return a SQL expression for the 64-bit hash of the key columns."""
    return f"xxhash64({', '.join(map(column, keys))})"


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter of bounded size: each key sets three bits in one 64-bit cell."""

    cells: DataFrame

    @classmethod
    def of(cls, hashes_df: DataFrame) -> "Sieve":
        """Build a Bloom filter from the `hash_keys` values in the `hash` column."""
        bucketed_df = with_columns(hashes_df, _cell=_cell("hash"))
        return cls(
            checkpoint(
                aggregate(bucketed_df, ["_cell"], _bits=f"bit_or({_bits('hash')})")
            )
        )

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches on `keys`."""
        hash_expr = hash_keys(keys)
        bucketed_df = with_columns(rows, _cell=_cell(hash_expr))
        joined_df = bucketed_df.join(broadcast(self.cells), "_cell", "left")
        might_match = expr(f"(~coalesce(_bits, 0L) & {_bits(hash_expr)}) = 0")
        return tuple(
            joined_df.filter(cond).drop("_cell", "_bits")
            for cond in (might_match, ~might_match)
        )


def _cell(hash_expr: str) -> str:
    return f"pmod(shiftright({hash_expr}, 18), {CELLS})"


def _bits(hash_expr: str) -> str:
    masks = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return f"({' | '.join(masks)})"
