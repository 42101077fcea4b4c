"""Hierarchical time slots that turn a point-in-interval range join into an equi-join.

Level 0 has one-microsecond slots, and each higher-level slot spans 16 slots of the level below. An interval
is covered by a few slots per level, and a timestamp falls in one slot per level. A timestamp is in an
interval if and only if they share a slot, and they never share more than one.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 4
_FAN_OUT = 1 << _BITS


@dataclass(frozen=True)
class TimeSlots:
    """Slot hierarchy for timestamps from ``first`` to ``last``, in epoch microseconds."""

    first: int
    last: int

    @property
    def _top(self) -> int:
        """The number of bits spanned by the root slot."""
        return -(-(self.last - self.first).bit_length() // _BITS) * _BITS

    def _name(self, bits: str, index: str) -> str:
        # The leading set bit encodes the level, making slot ids unique across levels.
        return f"shiftleft(1L, {self._top} - {bits}) + {index}"

    def holding(self, timestamp: str) -> Column:
        """Return the slots containing ``timestamp``, a SQL expression in epoch microseconds."""
        slot_id = self._name("bits", f"shiftright({timestamp} - {self.first}L, bits)")
        return F.expr(
            f"transform(sequence(0, {self._top}, {_BITS}), bits -> {slot_id})"
        )

    def tiling(self, start: str, end: str) -> Column:
        """Return the maximal slots that cover start <= t < end.

        The bounds are SQL expressions in epoch microseconds. A null ``end`` is unbounded.
        """
        low = f"greatest({start} - {self.first}L, 0)"
        high = f"IF({end} <= {self.last}L, {end} - {self.first}L, shiftleft(1L, {self._top}))"

        def in_range(index: str, bits: str) -> str:
            return f"(shiftleft({index}, {bits}) >= {low} AND shiftleft({index} + 1, {bits}) <= {high})"

        def siblings(offset: str) -> str:
            first_sibling = f"shiftright({offset}, bits + {_BITS}) * {_FAN_OUT}"
            return f"sequence({first_sibling}, {first_sibling} + {_FAN_OUT - 1})"

        is_maximal = f"{in_range('i', 'bits')} AND NOT {in_range(f'shiftright(i, {_BITS})', f'bits + {_BITS}')}"
        level_indices = f"filter(array_union({siblings(low)}, {siblings(f'{high} - 1')}), i -> {is_maximal})"
        slot_ids = f"transform({level_indices}, i -> {self._name('bits', 'i')})"
        slots = f"transform(sequence(0, {self._top}, {_BITS}), bits -> {slot_ids})"
        return F.expr(
            f"CASE WHEN {low} >= {high} THEN array() WHEN {in_range('0L', str(self._top))} THEN array(1L) "
            f"ELSE flatten({slots}) END"
        )
