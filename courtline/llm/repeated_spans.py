"""Remove passages that an earlier document has already.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller identifier. Of all suffixes of the texts only those at
anchors are sorted. An anchor is the place of the least hash of ``SHORT`` bytes
within a string of ``LENGTH`` bytes. It is the same wherever the string stands,
so equal strings meet at equal suffixes. A suffix is kept as far as its strings
reach, with the bytes that they have before the anchor.

Each task sorts the suffixes of a slice of texts and sends them as front-coded
runs: only what differs from the suffix before is stored. The runs of one part
of all anchors are merged by loser trees. They know how much each contender
shares with the last winner, so that only those that share equally much are
compared. In the merged order a suffix shares most with one of its neighbours, and
strings that reach further than that occur once. The strings that are left are
told apart by a hash of 64 bits; the least identifier of each decides.

A passage that many documents share is one suffix in each run, however many of a
slice's documents have it. A part is held in memory by one task, so the number of
parts and of the tasks that merge them grows with the texts.

A null text is empty and a null identifier the largest one. Rows that share an
identifier are not earlier than each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.batches import map_texts, text_bytes
from courtline.llm.shingles import mix
from courtline.sources.tables import read_table
from courtline.workspace import RoundState

LENGTH = 50
#: Bytes of the short strings whose least hash is an anchor: one number of 64 bits.
SHORT = 8
#: Most bytes that a string has before its anchor.
BEFORE = LENGTH - SHORT
#: Bytes of text whose suffixes make a run, and bytes whose anchors are sought at a time.
RUN_BYTES, BLOCK_BYTES = 10_000_000, 30_000
#: Parts that a task merges one after the other, and the most bytes of text whose anchors make a part on average.
PARTS_EACH, PART_BYTES = 4, 8_000_000
#: A suffix is compared by words of eight bytes.
WORDS = -(-LENGTH // 8)
#: Suffixes that a loser tree merges, about.
STRETCH = 128
#: Suffixes whose strings are compared at a time.
AT_ONCE = 2_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
#: The bytes from the anchor on, then those before it, nearest first.
_COLUMNS = np.concatenate([np.arange(BEFORE, BEFORE + LENGTH), np.arange(BEFORE)[::-1]])
_PLACES = np.arange(LENGTH + BEFORE, dtype=np.uint8)


def _eights(data: np.ndarray) -> np.ndarray:
    """The number that the eight bytes from each place on make."""
    return np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,)).copy()


def string_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``LENGTH`` bytes from each place on."""
    # Each word is mixed once for all the strings that hold it.
    words, n = mix(_eights(data)), len(data) - LENGTH + 1
    out = np.zeros(n, dtype=np.uint64)
    for at in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        out *= _ODD
        out += words[at: at + n]
    return out


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, anchor, first and last start of each stretch of strings that have one anchor."""
    n = max(0, len(data) - LENGTH + 1)
    anchor, new = np.empty(n, np.int32), np.ones(n, bool)
    for low in range(0, n, BLOCK_BYTES):
        short = mix(_eights(data[low: low + BLOCK_BYTES + LENGTH - 1]))
        # The place stands in the low half: of equal short strings the first one counts.
        least, width = short & ~_LOW | np.arange(len(short), dtype=np.uint64), 1
        while width * 2 <= BEFORE + 1:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if rest := BEFORE + 1 - width:
            least = np.minimum(least[:-rest], least[rest:])
        anchor[low: low + BLOCK_BYTES] = (least & _LOW).astype(np.int32) + low
    np.not_equal(anchor[1:], anchor[:-1], out=new[1:])
    # Strings that would end in the next text are stretches of their own, which are left out.
    for starts in (bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - LENGTH + 1)):
        new[starts[starts < n]] = True
    first = np.flatnonzero(new)
    last, text = np.append(first, n)[1:] - 1, np.searchsorted(bounds, first, "right") - 1
    inside = first + LENGTH <= bounds[text + 1]
    return text[inside], anchor[first[inside]].astype(np.int64), first[inside], last[inside]


def _shrink(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=1).compress(data, asbytes=True)


def _restore(small: bytes) -> bytes:
    return pa.decompress(small[8:], int.from_bytes(small[:8], "little"), codec="zstd", asbytes=True)


def _pack(values: np.ndarray) -> bytes:
    """``values`` compressed, the like bytes of all numbers side by side."""
    return _shrink(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes())


def _unpack(packed: bytes, dtype: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(_restore(packed), np.uint8).reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def _own(after: np.ndarray, before: np.ndarray, same: np.ndarray | int = 0) -> np.ndarray:
    """Which columns of its row each suffix fills, but for the first ones that it shares with the row before."""
    after, before = after.astype(np.uint8)[:, None], before.astype(np.uint8)[:, None]
    own = (_PLACES < after) | (_PLACES >= LENGTH) & (_PLACES < before + np.uint8(LENGTH))
    return own & (_PLACES >= np.asarray(same, np.uint8).reshape(-1, 1))


RUN = "part int, ids binary, text_keys binary, text binary, start binary, after binary, before binary, same binary, bytes binary"


def sorted_runs(batch: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    """The suffixes at the anchors of all texts of ``batch`` (``id``, ``text_key``, ``text``), sorted and front-coded, one run for each part."""
    data, bounds = text_bytes(batch.column("text"))
    text, anchor, first, last = anchors(data, bounds)
    after, before = LENGTH - (anchor - last), anchor - first
    around = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(LENGTH, np.uint8)])
    rows = np.take(np.lib.stride_tricks.sliding_window_view(around, BEFORE + LENGTH)[anchor], _COLUMNS, axis=1)
    rows *= _own(after, before)
    heads = np.ascontiguousarray(rows[:, :SHORT]).view("<u8").ravel()
    part = (mix(heads * _ODD) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel())
    order = order[np.argsort(part[order], kind="stable")]
    part, rows = part[order], rows[order]
    same = np.zeros(len(rows), np.uint8)
    differs = rows[1:] != rows[:-1]
    same[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    same[cuts] = 0
    own = _own(after[order], before[order], same)
    ids, keys = (batch.column(c).to_numpy() for c in ("id", "text_key"))
    out = []
    for a, b in zip(cuts, np.append(cuts, len(part))[1:], strict=True):
        here = order[a:b]
        texts, number = np.unique(text[here], return_inverse=True)
        out.append((int(part[a]), _pack(np.diff(ids[texts], prepend=0)), _pack(keys[texts]), _pack(number.astype(np.uint32)),
                    _pack((first[here] - bounds[text[here]]).astype(np.uint32)), _pack(after[here].astype(np.uint8)),
                    _pack(before[here].astype(np.uint8)), _pack(same[a:b]), _pack(rows[a:b][own[a:b]])))
    names = [c.split()[0] for c in RUN.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.binary() if i else pa.int32()) for i in range(len(names))], names=names)


def merge_runs(runs: list[np.ndarray], shared: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted ``runs`` of suffixes (rows of ``WORDS`` numbers) by loser trees.

    ``shared`` says how many words each suffix has in common with the one before
    it in its run. Returns the run of each suffix in merged order, and how many
    words it has in common with the one before it there.

    The merged order is cut into stretches of about equal length. Each has a tree,
    and all trees take a step at a time together.
    """
    words, known = np.concatenate(runs).astype(np.uint64, copy=False), np.concatenate([*shared, [0]])
    sizes = np.array([len(run) for run in runs])
    ends, leaves = np.cumsum(sizes), 1 << max(1, (len(runs) - 1).bit_length())
    keys = words.astype(">u8").view(f"S{WORDS * 8}").ravel()
    # With many runs the stretches are longer, so that all trees together stay as small as the suffixes.
    cuts = np.sort(keys[::max(STRETCH, leaves // 4) // 8])[8::8]
    edges = np.zeros((leaves, len(cuts) + 2), np.int64)
    for run, (a, b) in enumerate(zip(ends - sizes, ends, strict=True)):
        edges[run] = [a, *(a + np.searchsorted(keys[a:b], cuts)), b]
    lengths = np.diff(edges).sum(axis=0)
    # The longest stretches come first, so that those not yet merged stay side by side.
    longest = np.argsort(-lengths)
    begin, lengths, trees = (np.cumsum(lengths) - lengths)[longest], lengths[longest], len(longest)
    # A contender is a run within a stretch. These tell its next suffix, its end and the words it shares with the last winner.
    at, end = edges[:, :-1][:, longest].ravel(), edges[:, 1:][:, longest].ravel()
    # One that has no suffix left shares less than all others, and never as much as another one.
    none = ~np.repeat(np.arange(leaves), trees)
    common, losers = np.where(at < end, 0, none), np.zeros((leaves, trees), np.int64)

    def play(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Winners and losers. Who shares more with the last winner comes first; only equals look at words, and the loser learns what it shares with this one."""
        m, n = common[a], common[b]
        second = n > m
        if len(equal := np.flatnonzero(m == n)):
            s, t = a[equal], b[equal]
            x, y = words.take(at[s], axis=0), words.take(at[t], axis=0)
            differs = (x != y).argmax(axis=1)
            place = differs + np.arange(0, x.size, WORDS)
            x, y = x.ravel()[place], y.ravel()[place]
            second[equal] = x > y
            common[np.where(x > y, s, t)] = np.where(x == y, WORDS, differs)
        return np.where(second, b, a), np.where(second, a, b)

    best = [*losers, *np.arange(leaves * trees).reshape(leaves, trees)]
    for node in range(leaves - 1, 0, -1):
        best[node], losers[node] = play(best[2 * node], best[2 * node + 1])
    winner, losers = best[1], losers.ravel()
    order, counts = np.empty((2, len(words)), np.int64)
    for step, n in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0]))):
        winner = winner[:n]
        order[begin[:n] + step], counts[begin[:n] + step] = at[winner], common[winner]
        at[winner] += 1
        common[winner] = np.where(at[winner] < end[winner], known[at[winner]], none[winner])
        node = winner // trees + leaves >> 1
        while node[0]:
            place = node * trees + np.arange(n)
            winner, losers[place] = play(winner, losers[place])
            node >>= 1
    begin = begin[(lengths > 0) & (begin > 0)]
    counts[begin] = (words[order[begin]] != words[order[begin - 1]]).argmax(axis=1)
    return np.repeat(np.arange(len(runs)), sizes)[order], counts


def _read_runs(runs: list[dict]) -> tuple[np.ndarray, ...]:
    """Of the suffixes of all runs: rows, bytes shared with the row before, bytes after and before the anchor, identifier, text key, first start."""
    column = lambda name, dtype: np.concatenate([_unpack(run[name], dtype) for run in runs])
    same, after, before = (column(name, np.uint8) for name in ("same", "after", "before"))
    own = _own(after, before, same)
    rows = np.zeros(own.shape, np.uint8)
    rows[own] = column("bytes", np.uint8)
    # The first suffix of a run shares nothing, so no run reads from another.
    whole, width = memoryview(rows.ravel()), rows.shape[1]
    for at, shared in zip(range(0, rows.size, width), same.tolist(), strict=True):
        if shared:
            whole[at: at + shared] = whole[at - width: at - width + shared]
    texts = [_unpack(run["text"], np.uint32) for run in runs]
    ids = np.concatenate([np.cumsum(_unpack(run["ids"], np.int64))[text] for run, text in zip(runs, texts, strict=True)])
    keys = np.concatenate([_unpack(run["text_keys"], np.int64)[text] for run, text in zip(runs, texts, strict=True)])
    return rows, same, after.astype(np.int64), before.astype(np.int64), ids, keys, column("start", np.uint32).astype(np.int64)


def _reach(rows: np.ndarray, same: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many bytes from its anchor on each suffix shares with the one most like it; runs begin at ``first``."""
    new = same < LENGTH
    padded = np.zeros((int(new.sum()), WORDS * 8), np.uint8)
    padded[:, :LENGTH] = rows[new, :LENGTH]
    cuts = np.cumsum(new)[first[1:] - 1]
    all_words = padded.view(">u8").astype(np.uint64)
    words, shared = np.split(all_words, cuts), np.split(same[new] // 8, cuts)
    order, common = merge_runs(words, shared)
    # The suffixes of a run keep their order, so the run's number alone tells which one is meant.
    merged = np.argsort(order, kind="stable")
    every = np.empty((len(order), WORDS), np.uint64)
    every[merged] = all_words
    differing = np.minimum(common, WORDS - 1)[1:]
    numbers = np.arange(1, len(every))
    x = every[numbers, differing] ^ every[numbers - 1, differing]
    both = np.minimum(differing * 8 + sum((x < np.uint64(1 << 64 - 8 * k)).astype(np.int64) for k in range(1, 8)) + (x == 0), LENGTH)
    reach = np.zeros(len(every), np.int64)
    reach[1:] = both
    reach[:-1] = np.maximum(reach[:-1], both)
    suffix = np.cumsum(new) - 1
    return np.where(np.bincount(suffix) > 1, LENGTH, reach[merged])[suffix]


def _repeats(runs: list[dict]) -> Iterator[pa.RecordBatch]:
    """Of the runs of one part, the spans of strings that an earlier document has."""
    rows, same, after, before, ids, keys, begins = _read_runs(runs)
    first = np.cumsum([0, *(int.from_bytes(run["same"][:8], "little") for run in runs[:-1])])
    # A string that goes on beyond what its suffix shares with another one occurs once.
    after = np.minimum(after, _reach(rows, same, first))
    # Suffixes that are equal to the one before in all bytes have the same strings, if as many.
    new = (same < rows.shape[1]) | (np.diff(after, prepend=0) != 0) | (np.diff(before, prepend=0) != 0)
    distinct = np.cumsum(new) - 1
    heads = np.flatnonzero(new)
    least = np.minimum.reduceat(ids, heads)
    counts = np.maximum((after + before)[heads] - LENGTH + 1, 0)
    slots = np.cumsum(counts) - counts
    hashes = np.zeros(int(counts.sum()), np.uint64)
    chosen = np.flatnonzero(counts)
    for low in range(0, len(chosen), AT_ONCE):
        some = chosen[low: low + AT_ONCE]
        at = heads[some]
        whole = rows[at][:, np.argsort(_COLUMNS)]
        places = np.arange(-BEFORE, LENGTH)
        data = whole[(places >= -before[at][:, None]) & (places < after[at][:, None])]
        sizes = (after + before)[at]
        row = np.repeat(np.arange(len(some)), counts[some])
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts[some]) - counts[some], counts[some])
        hashes[slots[some[0]]: slots[some[0]] + len(row)] = string_hashes(data)[(np.cumsum(sizes) - sizes)[row] + place]
    order = np.argsort(hashes)
    cuts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    owner = np.empty(len(hashes), np.int64)
    if len(cuts):
        by_slot = np.repeat(least, counts)[order]
        owner[order] = np.repeat(np.minimum.reduceat(by_slot, cuts), np.diff(np.append(cuts, len(order))))
    entries = np.flatnonzero(counts[distinct])
    for low in range(0, len(entries), AT_ONCE):
        some = entries[low: low + AT_ONCE]
        n = counts[distinct[some]]
        row = np.repeat(some, n)
        place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        at = np.flatnonzero(owner[slots[distinct[row]] + place] < ids[row])
        if len(at):
            cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(row[at]) != 0))
            a, b = at[np.append(0, cut + 1)], at[np.append(cut, len(at) - 1)]
            yield pa.RecordBatch.from_arrays([pa.array(ids[row[a]]), pa.array(keys[row[a]]), pa.array(begins[row[a]] + place[a]),
                                              pa.array(begins[row[b]] + place[b] + LENGTH)], names=["id", "text_key", "start", "end"])


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeats of each part; runs come sorted by part."""
    for _, runs in groupby((run for batch in batches for i in range(len(batch)) for run in batch.slice(i, 1).to_pylist()), key=lambda run: run["part"]):
        yield from _repeats(list(runs))


def split_work(text_size: int, partitions: int) -> tuple[int, int]:
    """How many parts the anchors of ``text_size`` bytes make, and how many tasks merge them: at least ``partitions``."""
    tasks = max(partitions, -(-text_size // (PART_BYTES * PARTS_EACH)))
    return tasks * PARTS_EACH, tasks


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (spans of bytes, end exclusive) and ``kept`` (binary) of each row of ``docs``."""
    state = RoundState(docs.sparkSession, "repeated-spans")
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = rows.select("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").alias("text_key"), "text")
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts, tasks = split_work(size, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    runs = map_texts(keyed.drop("doc_id"), "text", RUN, lambda batch: sorted_runs(batch, parts), RUN_BYTES)
    spans = runs.repartitionById(tasks, F.col("part") % tasks).sortWithinPartitions("part").mapInArrow(_merged, "id long, text_key long, start long, end long")
    spans = state.keep("spans", spans.groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    # The shuffled runs are no longer needed. Spark deletes such files when the JVM of its driver collects garbage.
    docs.sparkSession.sparkContext._jvm.System.gc()

    def shrink(batch: pa.RecordBatch) -> pa.RecordBatch:
        small = pa.array([_shrink(text.encode()) for text in batch.column("text").to_pylist()], pa.binary())
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "id", "text_key")), small], names=["doc_id", "id", "text_key", "text"])

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        removed, kept, sizes = [], [], []
        for text, own in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            data, runs = _restore(text), []
            for s in sorted(own or [], key=lambda s: s["start"]):
                if runs and s["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], s["end"])
                else:
                    runs.append(dict(s))
            edges = [0, *(e for r in runs for e in (r["start"], r["end"])), len(data)]
            removed.append(runs)
            sizes.append(len(data))
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    # Whole texts are shuffled to meet their spans, so they travel compressed.
    small = map_texts(keyed, "text", "doc_id long, id long, text_key long, text binary", shrink)
    return map_texts(small.join(spans, ["id", "text_key"], "left").select("doc_id", "text", "spans"), "text",
                     "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary", cut)


def repeated_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier documents have already, and the digest of the rest."""
    cut = without_repeats(read_table(spark, folder, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
