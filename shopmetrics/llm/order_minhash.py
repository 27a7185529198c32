"""Order MinHash fingerprints of texts, in Spark SQL expressions alone.

A text is seen as its runs of ``width`` words, each numbered by how often it
has occurred before. Every entry of the fingerprint takes the two runs of the
whole text that are smallest under its own hash, puts them back into text order
and hashes the tuple. So two texts agree in an entry only if they share these
runs *in the same order*: the likeness follows edit distance, not just common
words.

The entries' hashes are one hash counted from different points on: a run's value
is its distance from the entry's point, going round at the end. So the runs are
sorted once, and an entry finds its two by a binary search.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

ENTRIES = 32
POINTS = [k * (1 << 64) // ENTRIES - (1 << 63) for k in range(ENTRIES)]  # where each entry's hash starts
_PLACE = 26       # low bits that hold a position; the hash keeps the others
_HEX = 4          # digits per entry


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _placed(hashed: Column, place: Column) -> Column:
    """A hash with a position in its low bits: sorts by hash, remembers where."""
    return F.shiftleft(F.shiftright(hashed, _PLACE), _PLACE).bitwiseOR(place.cast("long"))


def _place(x: Column) -> Column:
    return x.bitwiseAND(F.lit((1 << _PLACE) - 1))


def _same_run(x: Column, y: Column) -> Column:
    return F.shiftright(x, _PLACE) == F.shiftright(y, _PLACE)


def _smaller(values: Column, point: Column) -> Column:
    """How many of the sorted ``values`` are below ``point``; found by halving steps."""
    halves = F.array(*[F.lit(1 << b) for b in range(_PLACE, -1, -1)])
    digits = F.length(F.bin(F.size(values)))
    return F.aggregate(F.slice(halves, _PLACE + 2 - digits, digits), F.lit(0), lambda n, step: F.when(
        F.coalesce(F.get(values, n + step - 1) < point, F.lit(False)), n + step).otherwise(n))


def _occurrence(runs: Column, x: Column, i: Column) -> Column:
    """How many equal runs stand before the ``i``-th in the sorted ``runs``; found by halving steps."""
    steps = F.array(*[F.lit(1 << b) for b in range(_PLACE - 2, -1, -1)])

    def further(back: Column, step: Column) -> Column:
        reach = i - back - step
        return F.when((reach >= 0) & _same_run(F.get(runs, F.greatest(reach, F.lit(0))), x), back + step).otherwise(back)

    return F.when((i > 0) & _same_run(F.get(runs, F.greatest(i - 1, F.lit(0))), x), F.aggregate(steps, F.lit(0), further)).otherwise(F.lit(0))


def fingerprint(text: Column, width: int = 2) -> Column:
    """A string of ENTRIES entries of 4 hex digits.

    Equal texts have equal fingerprints; null counts as empty. Words are parted
    at each white-space character. Texts of any length are read whole.
    """
    words = F.split(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     "), " ")
    runs = _with(words, lambda w: F.sort_array(F.transform(
        w, lambda x, i: _placed(F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]), i))))
    numbered = _with(runs, lambda r: F.sort_array(F.transform(
        r, lambda x, i: _placed(F.xxhash64(F.shiftright(x, _PLACE), _occurrence(r, x, i)), _place(x)))))

    def in_text_order(x: Column, y: Column) -> Column:
        first, second = F.when(_place(x) < _place(y), x).otherwise(y), F.when(_place(x) < _place(y), y).otherwise(x)
        return F.xxhash64(F.shiftright(first, _PLACE), F.shiftright(second, _PLACE))

    def entry(all_runs: Column, point: Column) -> Column:
        tuple_hash = _with(_smaller(all_runs, point), lambda n: in_text_order(
            F.get(all_runs, n % F.size(all_runs)), F.get(all_runs, (n + 1) % F.size(all_runs))))
        return F.lpad(F.hex(tuple_hash.bitwiseAND(F.lit((1 << 4 * _HEX) - 1))), _HEX, "0")

    points = F.array(*[F.lit(p) for p in POINTS])
    return F.lower(_with(numbered, lambda r: F.array_join(F.transform(points, lambda p: entry(r, p)), "")))


def likeness(a: Column, b: Column) -> Column:
    """The share of entries that two fingerprints have in common, from 0 to 1."""
    equal = [F.when(F.substring(a, _HEX * k + 1, _HEX) == F.substring(b, _HEX * k + 1, _HEX), 1).otherwise(0) for k in range(ENTRIES)]
    return sum(equal[1:], equal[0]) / F.lit(float(ENTRIES))
