"""Phrases whose words stand together more often than each would by chance.

Texts are parsed by their content: wherever two words in a row hash to a
trigger, one chunk ends and the next begins, and both hold these words. Equal
passages then give equal chunks, wherever they stand. Distinct chunks with their
frequencies are the dictionary; phrases are counted inside it, weighted, each in
the chunk that its first word does not end.

Phrases of n words are only counted where the phrases of n-1 words inside them
are frequent. These are told by a bitmap of fixed size: one too many is counted
now and then, and dropped by its true count, but none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passbook.sources.tables import shared_copy

#: Ends a piece of text; no phrase goes across it.
BREAK = b"."
#: A-Z to a-z, tabs to spaces, and all signs that end a piece to BREAK.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 9)
#: One pair of words in so many is a trigger.
TRIGGER_EVERY = 24
#: Bits of the map that tells frequent phrases: 8 MB, whatever the corpus.
BITS = 1 << 26
#: Bytes of chunks that are counted together.
BYTES_AT_ONCE = 6_000_000
#: A group's phrases are ranked in so many parts first.
RANKED_PARTS = 256
#: In decimals, as the products may pass 64 bits.
SCORE = "(1000000 * CAST(a AS DECIMAL(19)) * a) DIV (CAST(l AS DECIMAL(19)) * r)"
MIX = np.uint64(0x9E3779B97F4A7C15)


def parse(text: bytes, longest: int) -> list[bytes]:
    """The chunks of a text: words and breaks, joined by spaces. The last
    ``longest`` - 1 of each stand in the next chunk too."""
    words = text.translate(FOLDED).replace(BREAK, b" . ").split()
    if not words:
        return []
    words += [BREAK] * (longest - 1)
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    pairs = (codes[:-1] * MIX + codes[1:]) * MIX >> np.uint64(40)
    n = len(words) - longest + 1
    starts = [0, *(np.flatnonzero(pairs[1:n] % TRIGGER_EVERY == 0) + 1).tolist(), n]
    return [b" ".join(words[a:b + longest - 1]) for a, b in zip(starts, starts[1:])]


def dictionary(docs: DataFrame, longest: int, group_col: str, text_col: str) -> DataFrame:
    """Distinct chunks of each group with their number: ``grp, chunk, times``."""
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                chunks = [parse(t.as_py() or b"", longest) for t in part.column(1)]
                groups = part.column(0).take(np.repeat(np.arange(len(part)), [len(c) for c in chunks]))
                yield pa.record_batch([groups, pa.array([c for some in chunks for c in some], pa.binary()).cast(pa.string())],
                                      names=["grp", "chunk"])

    texts = docs.select(F.coalesce(F.col(group_col), F.lit("und")).cast("string"), F.col(text_col).cast("binary"))
    return texts.mapInArrow(parsed, "grp string, chunk string").groupBy("grp", "chunk").agg(F.count("*").alias("times"))


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(crc32, words.cast(pa.binary()).to_pylist()), np.uint64, len(words)) * MIX


def _rolled(words: np.ndarray, length: int) -> np.ndarray:
    """Places in the bitmap of the phrases that start at each word."""
    n = len(words) - length + 1
    mixed = np.zeros(max(n, 0), np.uint64)
    for k in range(length if n > 0 else 0):
        mixed = (mixed ^ words[k:k + n]) * MIX
        mixed ^= mixed >> np.uint64(32)
    return (mixed & np.uint64(BITS - 1)).astype(np.int64)


def _bitmap(frequent: DataFrame, length: int) -> np.ndarray:
    """Marks of all ``frequent`` phrases of so many words."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.split_pattern(batch.column(0), " ").flatten()
            at = _rolled(_hashes(words), length)[::length]
            yield pa.record_batch([pa.array(at >> 6), pa.array(np.int64(1) << (at & 63))], names=["slot", "bits"])

    found = (frequent.mapInArrow(marked, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits"))
             .toArrow())  # at most BITS / 64 rows
    bits = np.zeros(BITS // 64, np.int64)
    bits[found["slot"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint8)


def _counted(chunks: pa.Array, times: np.ndarray, length: int, longest: int, bits: np.ndarray | None) -> tuple[pa.Array, np.ndarray]:
    """Distinct phrases of ``length`` words in chunks of one group, with their
    weighted numbers."""
    split = pc.split_pattern(chunks, " ")
    size = pc.list_value_length(split).to_numpy()
    coded = split.flatten().dictionary_encode()
    word, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    n = len(word) - length + 1
    weight = np.repeat(times, size)[:n]
    ends = np.repeat(np.cumsum(size), size)[:n]
    own = np.arange(n) < ends - (longest - 1)  # the others count in the next chunk
    broken = word == pc.index(words, BREAK.decode()).as_py()
    for k in range(length):
        own &= ~broken[k:k + n]
    if bits is not None:
        at = _rolled(_hashes(words)[word], length - 1)
        seen = bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0
        own &= seen[:n] & seen[1:n + 1]
    place = np.flatnonzero(own)
    key = word[place]
    for k in range(1, length):
        key = (np.unique(key, return_inverse=True)[1] if k > 1 else key) * len(words) + word[place + k]
    _, first, which = np.unique(key, return_index=True, return_inverse=True)
    total = np.bincount(which, weights=weight[place]).astype(np.int64)
    parts = [words.take(pa.array(word[place[first] + k])) for k in range(length)]
    return (pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0]), total


def _phrases(chunks: DataFrame, length: int, longest: int, bits: np.ndarray | None) -> DataFrame:
    """Numbers of the phrases of so many words, by group. With one word, also
    the empty phrase, which stands once before every word."""
    def of_group(group: str, chunk: pa.Array, times: np.ndarray) -> pa.RecordBatch:
        phrase, n = _counted(chunk, times, length, longest, bits)
        if length == 1:
            phrase, n = pa.concat_arrays([phrase, pa.array([""])]), np.append(n, n.sum())
        return pa.record_batch([pa.array([group] * len(n), pa.string()), phrase, pa.array(n)], names=["grp", "phrase", "n"])

    def of_some(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).sort_by("grp").combine_chunks()
        groups = rows["grp"].to_pylist()
        starts = [k for k in range(len(groups)) if k == 0 or groups[k] != groups[k - 1]]
        for a, b in zip(starts, [*starts[1:], len(groups)]):
            some = rows.slice(a, b - a)
            yield of_group(groups[a], some["chunk"].combine_chunks(), some["times"].to_numpy())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column(1).nbytes
            if size > BYTES_AT_ONCE:
                yield from of_some(held)
                held, size = [], 0
        if size:
            yield from of_some(held)

    return (chunks.mapInArrow(counted, "grp string, phrase string, n long")
            .groupBy("grp", "phrase").agg(F.sum("n").alias("n")))


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, group_col: str = "lang",
                     text_col: str = "text") -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or more
    in their group: ``grp, phrase, n``. The empty phrase has the number of all
    words. Words are what spaces and tabs part, A-Z count as a-z, and phrases
    end at ``. , ; : ! ?`` and line breaks."""
    chunks = shared_copy(dictionary(docs, longest, group_col, text_col), "phrase_chunks")
    levels, bits = [], None
    for length in range(1, longest + 1):
        levels.append(shared_copy(_phrases(chunks, length, longest, bits).where(f"n >= {least} OR phrase = ''"), "frequent_phrases"))
        if length < longest:
            bits = _bitmap(levels[-1].where("phrase != ''").select("phrase"), length)
    return reduce(DataFrame.unionAll, levels)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered_percent: int = 50,
                 group_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Each group's ``top`` phrases of 2 to ``longest`` words by how much oftener
    they occur than their parts would meet by chance.

    A phrase with ``a`` occurrences is cut in two after each word; ``l`` and
    ``r`` are the numbers of its parts, and its score is the least
    ``floor(1000000 * a * a / (l * r))`` of all cuts, ties to the first. Phrases
    under ``least`` are left out, and so are those that stand inside a longer
    one which makes up ``covered_percent`` of their occurrences or more.

    Columns: ``grp, rank`` (from 1), ``phrase, a, l, r, n`` (words of the group)
    and ``score``; ties go to the larger ``a``, then to the smaller phrase in
    bytes. Null texts count as empty and null groups as ``und``; repeated rows
    count each time; other columns are ignored; an empty table gives an empty one.
    """
    counts = frequent_phrases(docs, longest, least, group_col, text_col)
    found = counts.withColumn("words", F.size(F.split("phrase", " "))).where("phrase != ''")
    phrases = found.where("words > 1").withColumnRenamed("n", "a")
    inner = F.expr("""flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),
                      start -> array_join(slice(split(phrase, ' '), start, size), ' '))))""")
    covers = (phrases.where("words > 2").select("grp", F.explode(inner).alias("phrase"), "a")
              .groupBy("grp", "phrase").agg(F.max("a").alias("longer")))
    kept = (phrases.join(covers, ["grp", "phrase"], "left")
            .where(f"longer IS NULL OR 100 * longer < {covered_percent} * a"))
    cut = kept.select("grp", "phrase", "a", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).selectExpr(
        "grp", "phrase", "a", "k", "substring_index(phrase, ' ', k) AS left_part", "substring_index(phrase, ' ', k - words) AS right_part")
    parts = found.select("grp", "phrase", "n")
    scored = (cut.join(parts.toDF("grp", "left_part", "l"), ["grp", "left_part"])
              .join(parts.toDF("grp", "right_part", "r"), ["grp", "right_part"])
              .withColumn("score", F.expr(SCORE)))
    lowest = (scored.groupBy("grp", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
              .select("grp", "phrase", "cut.*"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    # a group's best are among the best of its parts, which bounds what one task ranks
    for keys in (["grp", part], ["grp"]):
        lowest = lowest.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    words = counts.where("phrase = ''").select("grp", "n")
    return (lowest.join(words, "grp")
            .select("grp", "rank", "phrase", "a", "l", "r", "n", "score"))
