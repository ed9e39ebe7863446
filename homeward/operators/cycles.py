"""Negative cycle detection using exact sums of edge weights.

Every negative cycle has a starting point from which all prefix sums are negative. The search therefore starts at the
negative edges and extends only walks whose total stays below zero, so it ends quickly if there is no negative cycle.
Distances to a target are not used, so a cycle is detected however small its weight is relative to them.
"""

from __future__ import annotations

import math
import sys
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif

from homeward.operators.propagation import Network, iterate_passes
from homeward.operators.rules import PropagationRule

DIGIT_BITS = 40
ROUNDS_PER_PASS = 3

_PRECISION = sys.float_info.mant_dig
_LOWEST_BIT = sys.float_info.min_exp - _PRECISION


@dataclass(frozen=True)
class CycleSearch:
    """Negative cycle search for a graph whose weights are multiples of ``2 ** low`` and smaller than ``2 ** high``.

    Such weights can be summed exactly as multi-precision integers of a few 40-bit digits. The most significant digit
    comes first and carries the sign, so comparing digit arrays is equivalent to comparing the numbers.
    """

    network: Network
    low: int
    high: int

    @classmethod
    def prepare(cls, network: Network) -> CycleSearch | None:
        """Create a search, or return None if no weight is negative."""
        magnitude = nullif(F.abs("weight"), lit(0.0))
        min_weight, min_magnitude, max_magnitude = network.edges.agg(
            F.min("weight"), F.min(magnitude), F.max(magnitude)
        ).first()
        if min_weight is None or min_weight >= 0:
            return None
        return cls(
            network,
            max(math.frexp(min_magnitude)[1] - _PRECISION, _LOWEST_BIT),
            math.frexp(max_magnitude)[1],
        )

    def seeds(self) -> DataFrame:
        seed_nodes = (
            self.network.edges.filter("weight < 0").selectExpr("dst AS node").distinct()
        )
        return seed_nodes.selectExpr(
            "node",
            f"array_repeat(0L, {len(self._units())}) AS digits",
            "array(node) AS path",
        )

    def rule(self, weight: str = "weight") -> PropagationRule:
        """Build a rule that extends walks while their total is negative. Revisiting a node indicates a negative cycle."""
        base = 2**DIGIT_BITS
        units = ", ".join(self._units())
        digit_sums_sql = f"zip_with(digits, array({units}), (digit, unit) -> digit + bigint({weight} % (unit * {base}) / unit))"
        carry_sql = (
            f"array(digit + shiftright(lower[0], {DIGIT_BITS}), lower[0] & {base - 1})"
        )
        merge_sql = f"(lower, digit) -> IF(size(lower) = 0, array(digit), {carry_sql} || slice(lower, 2, size(lower)))"
        total_sql = f"aggregate(reverse({digit_sums_sql}), CAST(array() AS array<long>), {merge_sql})"
        return PropagationRule(
            {"digits": total_sql},
            {"path": "concat(array(src), path)"},
            allow=f"{total_sql}[0] < 0",
        )

    def finds_negative_cycle(self, nodes: DataFrame) -> bool:
        """Return whether ``nodes`` contain a negative cycle. They must include every node that can reach any of them."""
        return self._meets_itself(nodes, self.rule())

    def finds_deceptive_cycle(self, nodes: DataFrame, rounds: int) -> bool:
        """Return whether ``nodes`` contain a cycle that is negative, or could appear so through floating-point rounding.

        Each weight is reduced by more than the maximum rounding error of one addition on a route of up to ``rounds`` edges.
        """
        lowered_weight_sql = (
            f"weight - {math.ldexp(4, self.high + rounds.bit_length() - _PRECISION)}D"
        )
        return self._meets_itself(
            nodes,
            self.rule(
                f"IF(weight < 0, {lowered_weight_sql}, greatest({lowered_weight_sql}, 0D))"
            ),
        )

    def _units(self) -> list[str]:
        return [
            f"{math.ldexp(1, exponent)}D"
            for exponent in reversed(range(self.low, self.high, DIGIT_BITS))
        ]

    def _meets_itself(self, nodes: DataFrame, rule: PropagationRule) -> bool:
        seeds = self.seeds().join(nodes.select("node"), "node", "left_semi")
        with closing(
            iterate_passes(self.network, seeds, rule, rounds_per_pass=ROUNDS_PER_PASS)
        ) as passes:
            return any(progress.looped for progress in passes)
