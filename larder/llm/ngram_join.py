"""Joins documents whose sets of word n-grams overlap enough, by T-occurrence search.

Two sets with a Jaccard similarity of at least s differ in a bounded number d of members.
Split by hash into more than d parts, they agree on a part, so equal parts bring together
every pair that can link.  For large sets at a low similarity, min-hash signatures can do so with
fewer values (see ``similar_groups``).  Within such a block, documents are searched with inverted
lists: a partner must occur on at least T lists.  Short lists are merged, and the longest
ones only probed for the candidates that remain (DivideSkip).

Documents with equal sets are joined once, under one number.  Texts without words have no
set and link with nothing; a text with fewer words than n is one n-gram.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import MIX_A, MIX_B, batch, groups, keyed_texts, mix
from larder.llm.components import connected_components
from larder.sinks import run_folder, short_lived_shuffles, write_and_reload

BLOCK_MEMBERS = 400_000


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; A-Z in lower case, words between ASCII white space."""
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    out = mix(hashes[:len(hashes) - size + 1], np.uint64(size))
    for i in range(1, size):
        out = mix(out, hashes[i:len(hashes) - size + 1 + i])
    return np.unique(out)


class Bands:
    """Min-hash signatures; two sets of at least the given similarity share none with chance ``miss``."""

    ROWS = 5

    def __init__(self, similarity: Fraction, miss: float):
        self.count = math.ceil(math.log(miss) / math.log1p(-float(similarity) ** self.ROWS))
        seeds = np.arange(1, self.count * self.ROWS + 1, dtype=np.uint64)
        self.factors = (mix(seeds, MIX_A) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        self.masks = (mix(seeds, MIX_B) >> np.uint64(32)).astype(np.uint32)

    def signatures(self, members: np.ndarray) -> np.ndarray:
        least = np.full(len(self.masks), 2**32 - 1, np.uint32)
        short = (mix(members, MIX_B) >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(short), 256):
            hashed = (short[start:start + 256, None] ^ self.masks) * self.factors
            np.minimum(least, hashed.min(axis=0), out=least)
        out = np.arange(self.count, dtype=np.uint64)
        for row in least.reshape(self.count, self.ROWS).T:
            out = mix(out, row.astype(np.uint64))
        return out


class Partition:
    """Signatures such that two sets of at least the given similarity share one.

    Their number grows with the set.  Where it would exceed that of ``bands``, these are used.
    """

    RATIO = 1.5

    def __init__(self, similarity: Fraction, bands: Bands | None = None):
        self.similarity = similarity
        self.bands = bands

    @cache
    def _parts(self, level: int) -> tuple[int, int]:
        """The most members in which two sets of this size class may differ, and a number of parts."""
        low, high = math.ceil(self.RATIO ** level), math.ceil(self.RATIO ** (level + 1))
        most = math.floor(2 * (high - 1) * (1 - self.similarity) / (1 + self.similarity))
        parts = most + 1
        while most and parts * (1 - math.exp(-low / parts)) < most + 1 + math.sqrt(parts * math.exp(-low / parts)):
            parts += 1 + parts // 50
            if parts > 4 * most + 8:
                break
        return most, parts

    def level(self, size: int) -> int:
        level = int(math.log(size, self.RATIO))
        while math.ceil(self.RATIO ** (level + 1)) <= size:
            level += 1
        while math.ceil(self.RATIO ** level) > size:
            level -= 1
        return level

    def signatures(self, members: np.ndarray) -> np.ndarray:
        """Hashes of the parts, for the set's own size class and the next if a partner may be there.

        Only parts with members count.  If there are no more of them than members may
        differ, the set is split again into twice as many parts, until there are.
        """
        out, level = [], self.level(len(members))
        largest = math.floor(len(members) / self.similarity)
        for k in range(level, self.level(largest) + 1):
            most, parts = self._parts(k)
            if self.bands and most >= self.bands.count:  # so do all larger size classes
                out.append(self.bands.signatures(members))
                break
            for turn in range(64):
                salt = np.uint64(k * 64 + turn + 1)
                part = mix(members, salt) % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                part, starts = np.unique(part[order], return_index=True)
                total = np.add.reduceat(members[order] * MIX_B ^ (members[order] >> np.uint64(31)), starts)
                out.append(mix(mix(total, part), salt))
                if len(part) > most:
                    break
                parts = parts * 2
        return np.concatenate(out)


def links_in_block(sets: list[np.ndarray], similarity: Fraction, split: int | None = None) -> list[int]:
    """The smallest position linked with each set, directly or through others in the block.

    With ``split``, only sets before it are compared with sets from it on.  Pairs that are
    connected already aren't compared again.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    group = np.arange(n)
    up, down = similarity.numerator, similarity.denominator
    if n == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return [0, 0] if common * down >= (sizes.sum() - common) * up else [0, 1]
    members = np.concatenate(sets)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(members, kind="stable")
    members, lists = members[order], owner[order]
    _, starts, length = np.unique(members, return_index=True, return_counts=True)
    place = np.empty(len(order), np.int64)
    place[order] = np.repeat(np.arange(len(starts)), length)
    cuts = np.cumsum(sizes) - sizes
    keys = np.repeat(np.arange(len(starts)), length) * n + lists
    typical = np.argsort(-np.add.reduceat(length[place], cuts) / sizes, kind="stable")
    for q in typical.tolist():
        if split is not None and q >= split:
            continue
        own = place[cuts[q]:cuts[q] + sizes[q]]
        own = own[np.argsort(length[own], kind="stable")]
        # Overlap needed with a partner of each size, and the least over all sizes that fit.
        need = -(-(sizes + sizes[q]) * up // (up + down))
        fits = (sizes * down >= sizes[q] * up) & (sizes[q] * down >= sizes * up) & (group != group[q])
        if split is not None:
            fits[:split] = False
        if not fits.any():
            continue
        least = int(need[fits].min())
        long = min(least - 1, int(np.count_nonzero(length[own] > 8)))
        short, rest = own[:len(own) - long], own[len(own) - long:]
        count = np.bincount(np.concatenate([lists[starts[i]:starts[i] + length[i]] for i in short]), minlength=n)
        left = np.flatnonzero(fits & (count >= need - long) & (count > 0))
        count = count[left]
        for a in range(0, len(rest), 64):
            if not len(left):
                break
            probe = (rest[a:a + 64, None] * n + left).ravel()
            at = np.minimum(np.searchsorted(keys, probe), len(keys) - 1)
            count = count + (keys[at] == probe).reshape(-1, len(left)).sum(axis=0)
            able = count + max(0, len(rest) - a - 64) >= need[left]
            left, count = left[able], count[able]
        if len(left):
            same = np.unique(np.append(group[left], group[q]))
            group[np.isin(group, same)] = same[0]
    return group.tolist()


def similar_groups(df: DataFrame, words: int = 5, similarity: str = "0.8", key: str = "doc_id",
                   text: str = "text", block_members: int = BLOCK_MEMBERS, miss: float = 0) -> DataFrame:
    """One row per row of ``df``: key, n_shingles and component_id.

    Every link is found.  At lower similarities large sets need hundreds of signatures for
    that; a small ``miss``, the accepted chance of overlooking any one link, bounds them.

    Rows belong to one component if a chain of links joins them; its smallest key names it.
    Rows that share a key are judged by their own texts.
    """
    spark, limit = df.sparkSession, Fraction(similarity)
    folder, scheme = run_folder(spark, "similar-groups"), Partition(limit, Bands(limit, miss) if miss else None)
    signed_schema = pa.schema([("key", pa.int64()), ("n", pa.int64()), ("set_id", pa.int64()),
                               ("parts", pa.list_(pa.int64()))])
    texts = keyed_texts(df, key, text).select(F.col("key").cast("long").alias("key"), "text")

    def set_number(members: np.ndarray) -> int:
        total = np.add.reduce(mix(members, MIX_A), keepdims=True)
        return int(mix(total, np.uint64(len(members))).view(np.int64)[0])

    def sign(batches):
        for rows in batches:
            for start in range(0, len(rows), 1000):
                out = []
                part = rows.slice(start, 1000)
                for k, t in zip(part["key"].to_pylist(), part["text"], strict=True):
                    members = shingles(t.as_py(), words)
                    some = len(members) > 0
                    out.append((k, len(members), set_number(members) if some else None,
                                scheme.signatures(members).view(np.int64) if some else []))
                yield batch(signed_schema, *zip(*out, strict=True))

    signed = write_and_reload(texts.mapInArrow(sign, "key bigint, n bigint, set_id bigint, parts array<bigint>"),
                              f"{folder}/signed")
    # One row stands for all rows with an equal set.
    sets = signed.where("set_id is not null").groupBy("set_id") \
        .agg(F.min("key").alias("key"), F.first("n").alias("n"))
    parts = signed.select("set_id", F.explode("parts").alias("part"))
    shared = parts.groupBy("part").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most")) \
        .where("least <> most").select("part", "least")
    near = parts.join(shared, "part").where("set_id <> least").select(F.col("set_id").alias("a"), F.col("least").alias("b"))
    blocks = connected_components(near.distinct(), f"{folder}/blocks")
    members = blocks.join(sets, F.col("node") == F.col("set_id")).select("component", "set_id", "key", "n")
    # A block with many members is cut into pieces that are compared two by two.
    pieces = members.groupBy("component").agg(F.ceil(F.sum("n") / block_members).alias("pieces"))
    members = members.join(pieces, "component").withColumn("piece", F.pmod(F.hash("set_id"), "pieces"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1),
                        lambda other: F.struct(F.least("piece", other).alias("i"), F.greatest("piece", other).alias("j")))
    placed = members.select("component", "set_id", "key", "piece", "pieces")
    # Stored, so that the shuffled texts are gone before the sets are dealt out.
    with short_lived_shuffles(spark):
        member_texts = write_and_reload(texts.join(placed, "key"), f"{folder}/members")
    full = pa.schema([("set_id", pa.int64()), ("component", pa.int64()), ("piece", pa.int64()), ("pieces", pa.int64()),
                      ("members", pa.binary())])

    def expand(batches):
        for rows in batches:
            for start in range(0, len(rows), 1000):
                out, part = [], rows.slice(start, 1000)
                for number, component, piece, pieces_, t in zip(
                        *[part[c].to_pylist() for c in ("set_id", "component", "piece", "pieces", "text")], strict=True):
                    found = shingles(t, words)
                    if set_number(found) == number:  # a repeated key may bring other texts
                        out.append((number, component, piece, pieces_, found.tobytes()))
                if out:
                    yield batch(full, *zip(*out, strict=True))

    def link(batches):
        out = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        for table in groups(batches, "component", "i", "j"):
            i, j = table["i"][0].as_py(), table["j"][0].as_py()
            numbers, piece = table["set_id"].to_numpy(), table["piece"].to_numpy()
            _, once = np.unique(numbers, return_index=True)
            once = once[np.argsort(piece[once], kind="stable")]
            blobs = table["members"]
            found = links_in_block([np.frombuffer(blobs[int(k)].as_py(), np.uint64) for k in once], limit,
                                   int((piece[once] == i).sum()) if i != j else None)
            numbers = numbers[once]
            linked = [(numbers[a], numbers[b]) for a, b in enumerate(found) if a != b]
            if linked:
                yield batch(out, *zip(*linked, strict=True))

    spread = member_texts.select("set_id", "component", "piece", "pieces", "text") \
        .mapInArrow(expand, "set_id bigint, component bigint, piece bigint, pieces bigint, members binary") \
        .select("set_id", "component", "piece", "members", F.explode(pairs).alias("pair")) \
        .select("set_id", "component", "piece", "members", "pair.i", "pair.j")
    links = spread.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j") \
        .mapInArrow(link, "a bigint, b bigint")
    found = connected_components(links, f"{folder}/links")
    named = signed.select("key", "n", "set_id").join(found, F.col("set_id") == F.col("node"), "left") \
        .withColumn("group", F.coalesce("component", "set_id"))
    least = named.where("group is not null").groupBy("group").agg(F.min("key").alias("component_id"))
    return named.join(least, "group", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
