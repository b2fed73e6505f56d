"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each position at which more than half of the
document's word shingles' 64-bit hashes have one. Similar texts share most
shingles, so their fingerprints differ in few bits.

Fingerprints that differ in at most three bits are found in the middle: each
emits its variants with at most one bit flipped. Two fingerprints up to two
bits apart have a variant in common. Of three differing bits, one is left
over; so variants are shuffled three times, each time on the variant with
another third of its bits blanked, and variants that meet and differ within
that third are compared there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from passbook.llm.components import components, star_links
from passbook.sources.tables import shared_copy

SEED = 42
MAX_BITS = 3
THIRDS = (range(0, 21), range(21, 42), range(42, 64))
#: Bits of each third, and the variants taken while it is blanked: the
#: fingerprint itself, and one flip of each bit outside the third.
BITS = [np.array([1 << b for b in third], dtype=np.uint64) for third in THIRDS]
FLIPS = [np.array([0] + [1 << b for b in range(64) if b not in third], dtype=np.uint64) for third in THIRDS]
BLANK = [~np.bitwise_or.reduce(bits) for bits in BITS]
TRIPLES = [np.array([a | b | c for a, b, c in combinations(bits.tolist(), 3)], dtype=np.uint64) for bits in BITS]
#: Variants that one task compares at a time.
VARIANTS_PER_TASK = 1_000_000


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """SimHash of one UTF-8 text, signed. Letters A-Z are lower-cased; words
    end at ASCII white space. A text of fewer words is one shingle; a text
    without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    last = (ends - 1).tolist()[min(words_per_shingle, len(words)) - 1:]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 16_384):  # a long text takes no more memory than a short one
        bits = np.unpackbits(hashes[k:k + 16_384].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words_per_shingle: int = 3) -> DataFrame:
    """(id, simhash) of every row. A null text counts as empty."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", words_per_shingle) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], names=["id", "simhash"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(of_batches, "id long, simhash long"))


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (third, variant, flip, node) of fingerprints (simhash, node)."""
    for batch in batches:
        for k in range(0, batch.num_rows, 2_000):
            part = batch.slice(k, 2_000)
            prints, nodes = (c.to_numpy(zero_copy_only=False) for c in part.columns)
            for third, flips in enumerate(FLIPS):
                variants = prints.view(np.uint64)[:, None] ^ flips
                yield pa.record_batch([
                    pa.array(np.full(variants.size, third, dtype=np.int8)),
                    pa.array(variants.ravel().view(np.int64)),
                    pa.array(np.tile(np.arange(len(flips), dtype=np.int8), len(prints))),
                    pa.array(np.repeat(nodes, len(flips))),
                ], names=["third", "variant", "flip", "node"])


def _pairs_within(third: int, variant: np.ndarray, flip: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of variants that link their fingerprints; enough pairs to
    connect all that belong together, their number in proportion to the rows."""
    blanked = variant & BLANK[third]
    order = np.lexsort((variant, blanked))
    same = blanked[order][1:] == blanked[order][:-1]
    order = order[np.append(same, False) | np.append(False, same)]  # the others meet nothing
    if not len(order):
        return
    order = order[np.argsort(variant[order], kind="stable")]
    values, first, group = np.unique(variant[order], return_index=True, return_inverse=True)
    yield order, order[first][group]  # equal variants: at most two bits apart

    def partners(of: np.ndarray, at: np.ndarray, patterns: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for k in range(0, len(of), 1_000):
            wanted = of[k:k + 1_000, None] ^ patterns
            place = np.minimum(np.searchsorted(of, wanted), len(of) - 1)
            row, col = np.nonzero(of[place] == wanted)
            yield at[k + row], at[place[row, col]]

    yield from partners(values, order[first], BITS[third])  # and one more bit in this third
    plain = order[flip[order] == 0]
    values, first = np.unique(variant[plain], return_index=True)
    blanked, groups = np.unique(values & BLANK[third], return_inverse=True)
    shared = np.bincount(groups, minlength=len(blanked))[groups] > 1
    if shared.any():
        yield from partners(values[shared], plain[first[shared]], TRIPLES[third])  # all three bits in this third


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verified links between the fingerprints whose variants meet here."""
    parts = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches if b.num_rows]
    if not parts:
        return
    third, variant, flip, node = (np.concatenate(c) for c in zip(*parts))
    parts.clear()
    left, right = [], []
    for k, flips in enumerate(FLIPS):
        mine = third == k
        v, f, n = variant[mine].view(np.uint64), flip[mine], node[mine]
        for a, b in _pairs_within(k, v, f):
            apart = np.bitwise_count((v[a] ^ flips[f[a]]) ^ (v[b] ^ flips[f[b]]))
            near = (apart <= MAX_BITS) & (n[a] != n[b])
            left.append(n[a][near])
            right.append(n[b][near])
    if sum(map(len, left)):
        nodes, roots = star_links(np.concatenate(left), np.concatenate(right))
        yield pa.record_batch([pa.array(nodes), pa.array(roots)], names=["node", "root"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``id``, ``simhash`` (bigint; its bits are the fingerprint) and
    ``component_id``: the smallest id reachable over fingerprints that differ
    in at most three bits, the document's own included.

    One row per input row, repeated rows too. Texts that are null, empty or
    blank have fingerprint 0 and are linked like any other; rows with a null id
    get a fingerprint and no component. Other columns of ``docs`` are ignored.
    An empty table gives an empty one.

    Equal fingerprints are reduced to one before the search, so a group of any
    number of copies costs no more there than one document.
    """
    spark = docs.sparkSession
    found = shared_copy(fingerprints(docs, id_col, text_col, words_per_shingle), "simhash")
    nodes = shared_copy(found.where("id IS NOT NULL").groupBy("simhash").agg(F.min("id").alias("node")), "simhash_nodes")
    rows = nodes.count() * sum(map(len, FLIPS))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // VARIANTS_PER_TASK + 1)
    blank = F.element_at(F.array(*(F.lit(int(m.astype(np.int64))) for m in BLANK)), F.col("third") + 1)
    links = (nodes.select("simhash", "node")
             .mapInArrow(_variants, "third byte, variant long, flip byte, node long")
             .repartition(tasks, F.col("third"), F.col("variant").bitwiseAND(blank))
             .mapInArrow(_links, "node long, root long"))
    groups = (nodes.join(components(links), "node", "left")
              .select("simhash", F.coalesce("root", "node").alias("component_id")))
    return (found.join(groups, "simhash", "left")
            .select("id", "simhash", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")))
