"""Passages that repeat across documents, also where the copies differ a little.

Seeds are all four-word shingles, so any 40 words of which four in five are
equal and in step have one in common. Each is joined to its occurrence in the
document of smallest id. Long stretches are seeds too, thinned to those of
lowest hash in some window of eight, so a passage is found whole where each of
its sentences stands elsewhere. Runs of matches that follow each other in both
documents are chained, less a cost for the words between them; a Fenwick tree
finds each run's best predecessor. The texts are then aligned word by word along
each chain. A passage shared by any number of documents gives one link a copy,
not one a pair.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from passbook.sources.tables import shared_copy

#: With one word in five changed, some four in a row are still equal.
SHINGLE = 4
WINDOW = 8
#: Seeds and matches are shuffled in packed groups: so many at least, and one
#: for so many bytes of text.
BUCKETS, BUCKET_BYTES = 4096, 8_000_000
#: What a word between two runs takes off a chain's score of matched words.
GAP_COST = 0.1
SEEDS_AT_ONCE = 1_000_000
#: Words within which a seed's return counts as a text that goes in circles.
CIRCLE = 64
#: Words that an alignment may skip at one place.
SKIP = 12
#: Rows of the table that marks changed documents, 64 marks in each.
MARK_ROWS = 1 << 19
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def word_hashes(text: bytes) -> np.ndarray:
    return np.array([xxh64_intdigest(w) for w in text.lower().split()], dtype=np.uint64)


def _slide(values: np.ndarray, of: np.ufunc) -> np.ndarray:
    for step in (1, 2, 4):  # windows of eight
        values = of(values[:-step], values[step:])
    return values


def _numbered(hashes: np.ndarray, pos: np.ndarray) -> np.ndarray:
    """Tells apart the returns of a seed in a text that goes in circles ("no no
    no ..."), so that the n-th turn matches the n-th turn of another text."""
    order = np.lexsort((pos, hashes))
    apart = (hashes[order][1:] != hashes[order][:-1]) | (np.diff(pos[order]) > CIRCLE)
    start = np.maximum.accumulate(np.where(np.append(True, apart), np.arange(len(pos)), 0))
    turn = np.empty(len(pos), dtype=np.uint64)
    turn[order] = np.arange(len(pos)) - start
    return hashes + turn * np.uint64(0xC2B2AE3D27D4EB4F)


def _hashed(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all stretches of so many words."""
    n = max(0, len(words) - length + 1)
    hashes = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    return hashes ^ hashes >> np.uint64(29)


def _thinned(hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that are lowest in some window."""
    if len(hashes) <= WINDOW:
        return np.array([hashes.argmin()] if len(hashes) else [], dtype=np.int64)
    lowest = np.pad(_slide(hashes, np.minimum), WINDOW - 1)
    return np.flatnonzero(_slide(lowest, np.maximum) == hashes)


def seeds(text: bytes, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and word positions of a text's seeds, short and long."""
    words = word_hashes(text)
    short, long = _hashed(words, SHINGLE), _hashed(words, max(SHINGLE + 1, least_words - WINDOW + 1))
    at, long_at = np.arange(len(short)), _thinned(long)
    return (np.concatenate([_numbered(short[at], at), long[long_at]]).view(np.int64),
            np.concatenate([at, long_at]).astype(np.int32))


def _packed(bucket: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row a bucket, with the bytes of the columns' values, all first bytes
    first, which compresses well."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
    values = np.concatenate([c[order].view(np.uint8).reshape(len(c), c.itemsize) for c in columns], axis=1)
    data = [values[a:b].T.tobytes() for a, b in zip(starts, [*starts[1:], len(bucket)])]
    return pa.record_batch([pa.array(bucket[starts], pa.int32()), pa.array(data, pa.binary())], names=["bucket", "data"])


def _unpacked(parts: list[bytes], *types: str) -> list[np.ndarray]:
    sizes = np.cumsum([0, *(np.dtype(t).itemsize for t in types)])
    values = np.concatenate([np.frombuffer(p, np.uint8).reshape(sizes[-1], -1) for p in parts], axis=1)
    return [np.ascontiguousarray(values[a:b].T).view(t).ravel() for a, b, t in zip(sizes, sizes[1:], types)]


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes]]]:
    """The buckets of a sorted partition."""
    last, held = None, []
    for batch in batches:
        for bucket, data in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket != last and held:
                yield last, held
                held = []
            last = bucket
            held.append(data)
    if held:
        yield last, held


def _some(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Seeds, documents and positions of about a million seeds at a time."""
    found, ids, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found.append(seeds(text.as_py(), least_words))
            ids.append(doc)
            size += len(found[-1][0])
            if size >= SEEDS_AT_ONCE:
                yield *map(np.concatenate, zip(*found)), np.repeat(ids, [len(p) for _, p in found])
                found, ids, size = [], [], 0
    if size:
        yield *map(np.concatenate, zip(*found)), np.repeat(ids, [len(p) for _, p in found])


def _occurrences(least_words: int, buckets: int):
    """Seeds by bucket of their hash. Where several documents read together have
    a seed, the later ones are already matched to the first and go to buckets
    below 0; all places in the first one stay open. So a seed of very many
    documents is only a few in the shuffle."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seed, pos, doc in _some(batches, least_words):
            order = np.lexsort((pos, doc, seed))
            own, fresh = doc[order], np.append(True, np.diff(seed[order]) != 0)
            first = np.maximum.accumulate(np.where(fresh, np.arange(len(seed)), 0))
            matched = own != own[first]
            at = np.sort(order[~matched])  # as they stand in the texts: ids beside each other are alike, which compresses
            open_ = seed[at]  # its bucket tells the lowest bits
            yield _packed(open_ & (buckets - 1), (open_ >> 32).astype(np.int32), (open_ >> 24).astype(np.uint8), doc[at], pos[at])
            if matched.any():
                at, first = order[matched], order[first[matched]]
                yield _packed(-1 - (doc[at] + pos[at]) % buckets, doc[at], doc[first], pos[at], pos[first])

    return of_batches


def _matched(buckets: int):
    """Matches each seed to its first occurrence. Matches go to buckets by pair
    of documents."""
    def dealt(held: list) -> pa.RecordBatch:
        doc, other, pos, other_pos = map(np.concatenate, zip(*held))
        pair = (doc.view(np.uint64) * np.uint64(31) + other.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        return _packed((pair >> np.uint64(40)).astype(np.int64) % buckets, doc, other, pos, other_pos)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for bucket, parts in _buckets(batches):
            if bucket < 0:
                held.append(_unpacked(parts, "<i8", "<i8", "<i4", "<i4"))
            else:
                high, low, doc, pos = _unpacked(parts, "<i4", "u1", "<i8", "<i4")
                seed = high.astype(np.int64) << 8 | low
                order = np.lexsort((pos, doc, seed))
                seed, doc, pos = seed[order], doc[order], pos[order]
                first = np.maximum.accumulate(np.where(np.append(True, seed[1:] != seed[:-1]), np.arange(len(seed)), 0))
                keep = doc != doc[first]
                held.append([doc[keep], doc[first][keep], pos[keep], pos[first][keep]])
            size += len(held[-1][0])
            if size >= SEEDS_AT_ONCE:
                yield dealt(held)
                held, size = [], 0
        if size:
            yield dealt(held)

    return of_batches


STRETCHES = "id long, other long, start int, end int, other_start int, other_end int, runs binary"


def _stretches(margin: int):
    """Stretches of a document with matches in another one. Each has its runs of
    matches, as (start, other start, length) in words."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in _buckets(batches):
            doc, other, pos, other_pos = _unpacked(parts, "<i8", "<i8", "<i4", "<i4")
            order = np.lexsort((pos, pos - other_pos, other, doc))
            doc, other, pos, other_pos = doc[order], other[order], pos[order], other_pos[order]
            pair = np.append(True, (doc[1:] != doc[:-1]) | (other[1:] != other[:-1]))
            start = np.flatnonzero(pair | np.append(True, (np.diff(other_pos) != np.diff(pos)) | (np.diff(pos) > SHINGLE)))
            length = pos[np.append(start[1:], len(pos)) - 1] + SHINGLE - pos[start]
            doc, other, pos, other_pos = doc[start], other[start], pos[start], other_pos[start]
            order = np.lexsort((pos, other, doc))
            doc, other, runs = doc[order], other[order], np.stack([pos, other_pos, length], axis=1)[order].astype("<i4")
            pair = (doc[1:] != doc[:-1]) | (other[1:] != other[:-1])
            # ends within a pair never fall if each pair is lifted above the one before
            lift = np.cumsum(np.append(0, pair)) << 32
            reach = np.maximum.accumulate(runs[:, 0] + runs[:, 2] + lift)
            first = np.flatnonzero(np.append(True, (runs[1:, 0] + lift[1:] - reach[:-1]) > 2 * margin))
            last = np.append(first[1:], len(runs))
            ends = runs[:, :2] + runs[:, 2:]
            low, high = np.minimum.reduceat(runs[:, :2], first), np.maximum.reduceat(ends, first)
            yield pa.record_batch([pa.array(c) for c in (doc[first], other[first], low[:, 0], high[:, 0], low[:, 1], high[:, 1])]
                                  + [pa.array([runs[a:b].tobytes() for a, b in zip(first, last)], pa.binary())],
                                  names=["id", "other", "start", "end", "other_start", "other_end", "runs"])

    return of_batches


Block = tuple[int, int, int]  # place in one text, place in the other, equal words


def _between(a: list[int], b: list[int], i: int, j: int, x: int, y: int) -> list[Block]:
    """Equal words where ``x`` words of one text stand against ``y`` of the
    other: in step with the words before up to some place, with those after
    from there on."""
    n, shift = min(x, y), (x - min(x, y), y - min(x, y))
    before = [a[i + k] == b[j + k] for k in range(n)]
    after = [a[i + shift[0] + k] == b[j + shift[1] + k] for k in range(n)] if x != y else before
    turn = max(range(n + 1), key=lambda t: sum(before[:t]) + sum(after[t:])) if x != y else n
    return ([(i + k, j + k, 1) for k in range(turn) if before[k]]
            + [(i + shift[0] + k, j + shift[1] + k, 1) for k in range(turn, n) if after[k]])


def _walk(a: list[int], b: list[int], i: int, j: int, stop: int) -> list[Block]:
    """Equal words from (i, j) on, past places of at most SKIP other words."""
    blocks = []
    while True:
        n, most = 0, min(stop - i, len(b) - j)
        while n < most and a[i + n] == b[j + n]:
            n += 1
        if n:
            blocks.append((i, j, n))
        i, j = i + n, j + n
        ahead: dict[tuple[int, ...], int] = {}
        for y in range(min(SKIP + 1, len(b) - j - 2)):
            ahead.setdefault(tuple(b[j + y:j + y + 3]), y)
        skips = [(max(x, y), x + y, x, y) for x in range(min(SKIP + 1, stop - i - 2))
                 if (y := ahead.get(tuple(a[i + x:i + x + 3]))) is not None]
        if not skips:
            return blocks
        _, _, x, y = min(skips)
        blocks += _between(a, b, i, j, x, y)
        i, j = i + x, j + y


def _similar(blocks: list[Block], least_words: int, least_similarity: float) -> Iterator[tuple[int, int, int, int, float]]:
    """The longest stretches of an alignment that are similar enough."""
    todo = [np.array(blocks)]
    while todo:
        blocks = todo.pop()
        if not len(blocks) or blocks[-1, 0] + blocks[-1, 2] - blocks[0, 0] < least_words:
            continue
        start, end, equal = blocks[:, :2], blocks[:, :2] + blocks[:, 2:], np.append(0, np.cumsum(blocks[:, 2]))
        longest, s, e = least_words - 1, 0, -1
        for k in range(len(blocks)):
            if end[-1, 0] - start[k, 0] <= longest:
                break
            enough = np.flatnonzero(equal[k + 1:] - equal[k] >= least_similarity * (end[k:] - start[k]).max(axis=1))
            if len(enough) and end[k + enough[-1], 0] - start[k, 0] > longest:
                s, e = k, k + int(enough[-1])
                longest = end[e, 0] - start[s, 0]
        if e >= 0:
            (i, j), (end_i, end_j) = start[s].tolist(), end[e].tolist()
            yield i, end_i, j, end_j, int(equal[e + 1] - equal[s]) / max(end_i - i, end_j - j)
            todo += [blocks[:s], blocks[e + 1:]]


def chains(runs: list[Block]) -> list[list[Block]]:
    """Runs of matches in chains that go forward in both texts, best first.

    A chain scores its matched words less GAP_COST for each word between its
    runs. In order of the first text, each run looks up the best chain that ends
    before it in the second: with the gap's cost split between its two ends,
    that is a largest value over a prefix, which a Fenwick tree keeps. Every run
    is in one chain.
    """
    if len(runs) == 1:
        return [runs]
    runs = sorted(runs)
    ends = [(i + n - SHINGLE + 1, j + n - SHINGLE + 1) for i, j, n in runs]  # runs may share the words of a seed
    places = sorted({j for _, j in ends})
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(places) + 1)
    score, before = [0.0] * len(runs), [-1] * len(runs)
    closing = sorted(range(len(runs)), key=lambda k: ends[k][0])
    closed = 0
    for k, (i, j, n) in enumerate(runs):
        while closed < k and ends[closing[closed]][0] <= i:  # runs that have ended in the first text can be followed
            q = closing[closed]
            value, at = (score[q] + GAP_COST * sum(ends[q]), q), bisect_left(places, ends[q][1]) + 1
            while at < len(tree):
                tree[at] = max(tree[at], value)
                at += at & -at
            closed += 1
        best, at = (0.0, -1), bisect_right(places, j)
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (i + j)
        score[k], before[k] = (n + gain, best[1]) if best[1] >= 0 and gain > 0 else (n, -1)
    found, free = [], [True] * len(runs)
    for k in sorted(range(len(runs)), key=lambda k: -score[k]):
        chain = []
        while k >= 0 and free[k]:
            free[k] = False
            chain.append(runs[k])
            k = before[k]
        if chain:
            found.append(chain[::-1])
    return found


def align(a: list[int], b: list[int], runs: list[Block], least_words: int, least_similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Passages that two word lists share: start, end, other start, other end
    and similarity. Each chain of matches is aligned by itself, the best first;
    words that it has aligned are left to it."""
    taken = bytearray(len(a))
    sides = (a, a[::-1]), (b, b[::-1])
    return [span for chain in chains(runs) for piece in _aligned_chain(*sides, chain, taken)
            for span in _similar(piece, least_words, least_similarity)]


def _aligned_chain(own: tuple[list[int], list[int]], other: tuple[list[int], list[int]], chain: list[Block], taken: bytearray) -> list[list[Block]]:
    """Equal words along a chain. An alignment starts from each run, the longest
    first, and goes both ways to the next run's. Two of them are one only if few
    words or mostly equal ones lie between, so other text is in none."""
    (a, back_a), (b, back_b) = own, other
    pieces: list[list[Block]] = []
    for i, j, n in sorted(chain, key=lambda r: -r[2]):
        free = taken.find(0, i, i + n)
        if free < 0 or a[free] != b[j + free - i]:
            continue
        i, j = free, j + free - i
        low, high = taken.rfind(1, 0, i) + 1, taken.find(1, i)
        left = _walk(back_a, back_b, len(a) - i, len(b) - j, len(a) - low)
        piece = ([(len(a) - x - k, len(b) - y - k, k) for x, y, k in reversed(left)]
                 + _walk(a, b, i, j, len(a) if high < 0 else high))
        pieces.append(piece)
        start, end = piece[0][0], piece[-1][0] + piece[-1][2]
        taken[start:end] = b"\1" * (end - start)
    joined: list[list[Block]] = []
    for piece in sorted(pieces):
        if joined:
            i, j = (joined[-1][-1][k] + joined[-1][-1][2] for k in (0, 1))
            x, y = piece[0][0] - i, piece[0][1] - j
            inner = _between(a, b, i, j, x, y) if 0 <= x and 0 <= y <= x + SKIP else []
            if 0 <= x and 0 <= y and max(x, y) <= max(SKIP, 2 * len(inner)):
                joined[-1] += inner + piece
                continue
        joined.append(piece)
    return joined


SPANS = "id long, start int, end int, other long, other_start int, other_end int, similarity double"


def _aligned(least_words: int, least_similarity: float):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, other, at, other_at, runs, words, other_words in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = (np.frombuffer(w, dtype="<u2").tolist() for w in (words, other_words))
                places = (np.frombuffer(runs, dtype="<i4").reshape(-1, 3) - (at, other_at, 0)).tolist()
                rows += [(doc, at + start, at + end, other, other_at + other_start, other_at + other_end, similarity)
                         for start, end, other_start, other_end, similarity in align(a, b, places, least_words, least_similarity)]
            columns = zip(*rows) if rows else [()] * 7
            types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  names=["id", "start", "end", "other", "other_start", "other_end", "similarity"])

    return of_batches


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two bytes a word: enough to align texts that share seeds."""
    for batch in batches:
        codes = [word_hashes(t.as_py()).astype("<u2").tobytes() for t in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(codes, pa.binary())], names=["id", "words"])


def repeated_passages(docs: DataFrame, least_words: int = 40, least_similarity: float = 0.8, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Passages that a document shares with one of smaller id.

    One row per passage and copy: ``id``, ``start``, ``end`` (words, the end
    excluded), ``other``, ``other_start``, ``other_end`` and ``similarity``
    (equal words in the alignment, as a share of the longer side). Words end at
    ASCII white space and A-Z count as a-z.

    Every copy but that of the smallest id has a row. Repeats within one
    document are not reported, nor are rows with a null id or text. Rows of the
    same id are one document. Other columns are ignored; an empty table gives
    an empty one.
    """
    texts = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
             .where("id IS NOT NULL AND text IS NOT NULL"))
    margin = least_words  # a similar passage has a match in any stretch of that length
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(BUCKETS, 1 << min(24, (size // BUCKET_BYTES).bit_length()))
    found = (texts.mapInArrow(_occurrences(least_words, buckets), "bucket int, data binary")
             .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_matched(buckets), "bucket int, data binary")
             .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_stretches(margin), STRETCHES))
    words = texts.mapInArrow(_word_codes, "id long, words binary").dropDuplicates(["id"])

    def cut(start: str, end: str) -> F.Column:
        return F.expr(f"substring(words, greatest({start} - {margin}, 0) * 2 + 1, ({end} + {margin} - greatest({start} - {margin}, 0)) * 2)")

    own = (shared_copy(found, "passage_stretches").join(words, "id")
           .select("id", F.col("other").alias("other_id"), F.greatest(F.col("start") - margin, F.lit(0)).alias("at"),
                   "other_start", "other_end", "runs", cut("start", "end").alias("own_words")))
    both = (own.join(words.withColumnRenamed("id", "other_id"), "other_id")
            .select("id", "other_id", "at", F.greatest(F.col("other_start") - margin, F.lit(0)).alias("other_at"), "runs", "own_words",
                    cut("other_start", "other_end").alias("other_words")))
    return both.mapInArrow(_aligned(least_words, least_similarity), SPANS)


def without_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans and the space after them."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, end in sorted(spans):
        kept.append(text[at:max(at, starts[start])])
        at = max(at, starts[min(end, len(starts) - 1)])
    return b"".join([*kept, text[at:]])


def without_repeats(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the given passages cut out of their texts; the copy in the
    document of smallest id stays. All rows and columns are kept; a text that
    is repeated as a whole becomes empty.

    Only texts that change are shuffled. They are told by marks in a table of
    fixed size: a few others may share one, and come through unchanged.
    """
    spans = shared_copy(passages.groupBy(F.col("id").alias("_id")).agg(F.collect_set(F.struct("start", "end")).alias("_spans")), "passage_spans")

    def hashed(key: str) -> F.Column:
        return F.xxhash64(F.col(key).cast("long"))

    slot, bit = f"shiftright(_hash, 6) & {MARK_ROWS - 1}", "int(_hash & 63)"
    marks = spans.select(hashed("_id").alias("_hash")).groupBy(F.expr(slot).alias("_slot")).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("_marks"))
    told = (docs.withColumn("_hash", hashed(id_col)).join(F.broadcast(marks), F.expr(f"_slot = {slot}"), "left")
            .withColumn("_changes", F.expr(f"coalesce(shiftright(_marks, {bit}) & 1, 0) = 1")).drop("_hash", "_slot", "_marks"))
    joined = told.where("_changes").drop("_changes").join(spans, F.col(id_col) == F.col("_id"), "left").drop("_id")
    place = docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old, spans = batch.column(place), batch.column(batch.num_columns - 1).to_pylist()
            new = [t.as_py() if not s or not t.is_valid else
                   without_words(t.as_py().encode(), [(x["start"], x["end"]) for x in s]).decode() for t, s in zip(old, spans)]
            columns = batch.columns[:-1]
            columns[place] = pa.array(new, old.type)
            yield pa.record_batch(columns, names=batch.schema.names[:-1])

    return told.where("NOT _changes").drop("_changes").unionAll(joined.mapInArrow(cut, docs.schema))
