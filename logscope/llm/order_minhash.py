"""Fingerprints of texts that tell how near two texts are by edit distance.

Order MinHash: a text's runs of three words are numbered by occurrence and
hashed. In each of 64 samples the two least runs are taken, put in the order in
which the text has them, and hashed together. Two texts agree in a sample only
if they share both runs in the same order, so that moved and replaced passages
count, not only the words used.

Each sample has its own order of runs. First come those whose hash lies in the
sample's range, a 64th of all values, then all others by a second hash that
differs from sample to sample. Ranges of long texts hold two runs or more, so
one hash serves all samples; only the samples that a short text leaves short of
runs need the second.

All steps are array functions within a row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# a packed number holds 40 bits of hash above 24 bits of position (taken modulo 2**24)
_HASH, _PLACE = "-16777216L", "16777215L"
_SAMPLES = 64


def with_fingerprint(df: DataFrame, text_col: str = "text", out_col: str = "fingerprint") -> DataFrame:
    """``df`` with ``out_col``, a string of 6 hexadecimal digits for each of 64 samples.

    Equal texts have equal fingerprints. Null and blank texts have an empty one.
    A column named ``out_col`` is replaced.
    """
    keep = [f"`{c}`" for c in df.columns if c != out_col]
    step = df.selectExpr(*keep, f"transform(filter(split(coalesce(`{text_col}`, ''), '[ \\\\t-\\\\r]'), w -> w <> ''), w -> xxhash64(w)) as _omh")
    step = step.selectExpr(*keep, f"sort_array(transform(_omh, (w, i) -> (xxhash64(w, get(_omh, i + 1), get(_omh, i + 2)) & {_HASH}) | (i & {_PLACE}))) as _omh")
    # equal runs now stand together: note where each begins, then number its occurrences
    starts = f"filter(sequence(0, size(_omh)), i -> i < size(_omh) and (i = 0 or (get(_omh, i) & {_HASH}) <> (get(_omh, i - 1) & {_HASH})))"
    step = step.selectExpr(*keep, "_omh", f"{starts} as _starts")
    numbered = f"""flatten(transform(_starts, (b, j) -> transform(sequence(0, coalesce(get(_starts, j + 1), size(_omh)) - b - 1),
        o -> (xxhash64(get(_omh, b) & {_HASH}, o) & {_HASH}) | (get(_omh, b + o) & {_PLACE}))))"""
    step = step.selectExpr(*keep, f"sort_array({numbered}) as _omh")
    sample = lambda x: f"shiftrightunsigned({x}, 58)"
    least = f"filter(_omh, (x, i) -> i < 2 or {sample('get(_omh, i - 2)')} <> {sample('x')})"
    step = step.selectExpr(*keep, "_omh", f"{least} as _least")
    pairs = f"filter(transform(_least, (x, i) -> if({sample('get(_least, i + 1)')} = {sample('x')}, struct({sample('x')} as sample, array(x, get(_least, i + 1)) as runs), null)), p -> p is not null)"
    step = step.selectExpr(*keep, "_omh", f"{pairs} as _full")
    step = step.selectExpr(*keep, "_omh", "_full", f"if(size(_omh) = 0, array(), array_except(transform(sequence(0, {_SAMPLES - 1}), s -> bigint(s)), _full.sample)) as _short")
    # negative numbers come first: the run in the sample's own range, if there is one
    ranked = f"if({sample('x')} = s, x | shiftleft(1L, 63), (shiftrightunsigned(xxhash64(x & {_HASH}, s), 1) & {_HASH}) | (x & {_PLACE}))"
    step = step.selectExpr(*keep, f"concat(_full, transform(_short, s -> struct(s as sample, slice(sort_array(transform(_omh, x -> {ranked})), 1, 2) as runs))) as _omh")
    one, two = f"(p.runs[0] & {_HASH})", f"(get(p.runs, 1) & {_HASH})"
    pair = f"""concat(lpad(hex(p.sample), 2, '0'), lpad(hex(65535 & case
        when size(p.runs) < 2 then xxhash64({one})
        when (p.runs[0] & {_PLACE}) < (p.runs[1] & {_PLACE}) then xxhash64({one}, {two}) else xxhash64({two}, {one}) end), 4, '0'))"""
    return step.selectExpr(*keep, f"array_join(transform(_omh, p -> {pair}), '') as `{out_col}`")


def likeness(a: Column, b: Column) -> Column:
    """Share of samples in which two fingerprints agree, from 0 to 1; two empty fingerprints are alike."""
    parts = lambda x: F.regexp_extract_all(x, F.lit("(.{6})"), F.lit(1))
    most = F.greatest(F.length(a), F.length(b)) / 6
    return F.when(a == b, 1.0).when(most == 0, 0.0).otherwise(F.size(F.array_intersect(parts(a), parts(b))) / most)
