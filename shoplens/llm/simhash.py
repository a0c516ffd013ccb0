"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, so similar texts differ in few of them. To find all
pairs within a distance d, the bits are cut into groups that each get a
threshold of their own. By the pigeonhole principle, any such pair is within
the threshold in one group at least when the thresholds plus one add up to
d + 1. Which groups get high, low or no thresholds is chosen by the number of
candidates that each choice is expected to give on the given fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.stores import saved
from shoplens.llm.texts import id_and_text, map_rows, packed_row, space_words, unpacked

BITS = 64
#: Fingerprints that a larger share of all rows has than one in so many are given to all tasks.
COMMON = 1000


def fingerprint(text: bytes | None, width: int) -> int:
    """Bit i is 1 if it is set in over half of the hashes of all `width`-word shingles."""
    words = space_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends[: len(words) - width]] if len(words) > width else [0]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts, ends[-len(starts) :])), np.uint64, len(starts))
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and `fingerprint` (long) of every row; texts without words have 0."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [fingerprint(t, width) for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    return map_rows(id_and_text(docs, id_col, text_col), step, "doc_id long, fingerprint long")


def _joint_ones(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits in how many both are 1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            for at in range(0, batch.num_rows, 1 << 16):
                values = batch.column(0).slice(at, 1 << 16).to_numpy(zero_copy_only=False).astype("<i8")
                bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], names=["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect()
    joint = np.zeros(BITS * BITS)
    for cell, n in cells:
        joint[cell] = n
    return prints.count(), joint.reshape(BITS, BITS)


def bit_groups(ones: np.ndarray, groups: int) -> list[list[int]]:
    """Bits in groups of equal width, each bit beside those that it goes along with most.

    `ones` has the share of fingerprints in which both of two bits are 1.
    """
    mean = np.diag(ones)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    alike = np.abs((ones - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(alike, 0)
    left, out = set(range(BITS)), []
    for size in (BITS // groups + (g < BITS % groups) for g in range(groups)):
        rest = sorted(left)
        group = [rest[int(alike[np.ix_(rest, rest)].sum(1).argmax())]]
        while len(group) < size:
            rest = sorted(left - set(group))
            group.append(rest[int(alike[np.ix_(rest, group)].sum(1).argmax())])
        left -= set(group)
        out.append(group)
    return out


def share_within(ones: np.ndarray, group: list[int], most: int) -> np.ndarray:
    """Expected share of pairs that differ in at most 0, 1, ... `most` bits of a group.

    Each bit's difference is taken to depend on that of the bit before it.
    """
    mean = ones[group[0], group[0]]
    # chance[d, x]: d differences so far, x: the last bit differs
    chance = np.zeros((most + 1, 2))
    chance[0, 0] = mean**2 + (1 - mean) ** 2
    if most:
        chance[1, 1] = 2 * mean * (1 - mean)
    for before, bit in zip(group, group[1:]):
        both = ones[before, bit]
        q = np.array([[1 - ones[before, before] - ones[bit, bit] + both, ones[bit, bit] - both], [ones[before, before] - both, both]])
        step = np.array([[(q**2).sum(), 2 * (q[0, 0] * q[0, 1] + q[1, 0] * q[1, 1])],
                         [2 * (q[0, 0] * q[1, 0] + q[0, 1] * q[1, 1]), 2 * (q[0, 0] * q[1, 1] + q[0, 1] * q[1, 0])]])
        step /= np.maximum(step.sum(1, keepdims=True), 1e-12)
        new = np.zeros_like(chance)
        new[:, 0] = chance @ step[:, 0]
        new[1:, 1] = (chance @ step[:, 1])[:-1]
        chance = new
    return np.cumsum(chance.sum(1))


def thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds that add up to the distance, by dynamic programming.

    `costs[g][t]` is what threshold t costs in group g; -1 leaves a group out
    and costs nothing. Each threshold plus one counts towards `distance` + 1.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in costs:
        new: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, distance - used + 1):
                total = cost + (group[t] if t >= 0 else 0.0)
                if used + t + 1 not in new or total < new[used + t + 1][0]:
                    new[used + t + 1] = (total, [*chosen, t])
        best = new
    return best[distance + 1]


def probe_plan(n: int, ones: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds: the plan with the fewest expected probes and candidates."""
    n = max(n, 1)
    plans = []
    for m in range(1, distance + 2):
        groups = bit_groups(ones, m)
        costs = []
        for group in groups:
            near = share_within(ones, group, distance)
            costs.append([n * sum(comb(len(group), k) for k in range(t + 1)) + n * n / 2 * near[t] for t in range(distance + 1)])
        cost, chosen = thresholds(costs, distance)
        plans.append((cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs of different fingerprints that differ in at most `distance` bits: `a`, `b`.

    `prints` has each fingerprint once. Candidates agree in one group of bits,
    but for the flips that its threshold allows; the distance is checked
    inside the join, so candidates are never written anywhere.
    """
    n, joint = _joint_ones(prints)
    plan = probe_plan(n, joint / max(n, 1), distance)
    value = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(g).alias("g"), value.bitwiseAND(F.lit(_signed(bits))).alias("key")) for g, (bits, _) in enumerate(plan)])
    flips = F.array(*[
        F.struct(F.lit(g).alias("g"), F.lit(_signed(bits)).alias("keep"), F.lit(_signed(flipped)).alias("flip"))
        for g, (bits, most) in enumerate(plan) for k in range(most + 1) for flipped in combinations(bits, k)])
    stored = prints.select(value.alias("b"), F.inline(keys))
    probes = prints.select(value.alias("a"), F.inline(flips)).select("a", "g", F.col("a").bitwiseXOR(F.col("flip")).bitwiseAND(F.col("keep")).alias("key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    joined = probes.alias("p").join(stored.alias("s"), (F.col("p.g") == F.col("s.g")) & (F.col("p.key") == F.col("s.key")) & (F.col("a") < F.col("b")) & near)
    return joined.select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `fingerprint` (long) and `component_id` of every row.

    Documents are linked when their fingerprints differ in at most `distance`
    bits; `component_id` is the smallest id that a document reaches over
    links. Equal fingerprints are compared once, however many rows have them.
    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows are all returned. Rows with a null id belong to their
    component without naming it; a component of such rows only has a null id.
    """
    rows = saved(fingerprints(docs, width, id_col, text_col), "fingerprints")
    prints = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"), F.count(F.lit(1)).alias("n")), "distinct-fingerprints")
    roots = connected_components(close_pairs(prints.select("fingerprint"), distance))
    linked = prints.join(roots, prints["fingerprint"] == roots["node"])
    lowest = linked.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = roots.join(lowest, "root").select(F.col("node").alias("fingerprint"), "component_id")
    groups = saved(prints.join(named, "fingerprint", "left").select("fingerprint", "n", F.coalesce("component_id", "lowest").alias("component_id")), "fingerprint-groups")
    # A fingerprint that one row in COMMON or more has would crowd a task; there are COMMON of them at most.
    total = groups.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(groups.where(F.col("n") * COMMON >= total).drop("n"))
    rest = groups.where(F.col("n") * COMMON < total).drop("n")
    found = rows.join(common, "fingerprint").unionByName(rows.join(common, "fingerprint", "left_anti").join(rest, "fingerprint"))
    return found.select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, width: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one document of each group of near duplicates: the one with the smallest id.

    Of repeated rows of that id one stays. Rows without an id can't be told
    apart by it and stay.
    """
    found = near_duplicates(docs, width, distance, id_col, text_col)
    dropped = found.where("doc_id != component_id").select("doc_id").distinct()
    rows = docs.select(packed_row(docs), F.col(f"`{id_col}`").cast("long").alias("doc_id"))
    kept = rows.join(dropped, "doc_id", "left_anti")
    return unpacked(kept.where("doc_id IS NULL").unionByName(kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])), docs.columns)
