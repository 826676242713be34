"""Long passages that occur more than once in a corpus, found by their bytes.

Every string of ``length`` bytes that starts at two places marks the bytes it covers. To
find them without one suffix array of the whole corpus, each start is given a key that only
depends on the string there: the smallest hash of its shorter substrings. Neighbouring
starts mostly share a key, and equal strings always do, so stretches of text can be
compared key by key, in blocks of bounded size.

Within a block, the Burrows-Wheeler transform of its stretches is refined breadth first: the
intervals of rows that begin with the same string are extended backwards by one byte at a
time, which yields the places where neighbouring rows share 0, 1, 2, ... bytes in this order.
The search stops at ``length``; rows not told apart by then begin with a repeated string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table, text_or_empty
from kestrel.scratch import stored

_SHORT = 64  # bytes of the substrings whose hashes make a key
_BLOCK = 1_500_000  # bytes compared together, more only where one key has more
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A well-mixed hash of the ``width`` bytes at every place."""
    n = len(data) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_ODD, len(data)))])
    found = (sums[width:] - sums[:-width]) * _powers(_INVERSE, n)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        found = (found ^ (found >> np.uint64(shift))) * np.uint64(factor)
    return found ^ (found >> np.uint64(31))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values)
    filled = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    filled[:n] = values
    blocks = filled.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(backward[: n - width + 1], forward[width - 1 : n])


def keyed_stretches(data: np.ndarray, length: int) -> Iterator[tuple[int, int, int, bool]]:
    """Runs of starts with one key: the key, the first start, how many, and whether the run may repeat itself."""
    if len(data) < length:
        return
    hashes = substring_hashes(data, _SHORT)
    width = length - _SHORT + 1
    keys = sliding_minimum(hashes, width)
    cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]).tolist()
    for start, end in zip(cuts[:-1], cuts[1:]):
        key = keys[start]
        yield int(key.view(np.int64)), start, end - start, np.count_nonzero(hashes[start : end + width - 1] == key) > 1


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` bytes or more, by doubling."""
    n = len(text)
    filled = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    rank = np.zeros(n, np.uint64)
    for k in range(8):
        rank = (rank << np.uint64(8)) | filled[k : n + k]
    sorted_by = 8
    while True:
        order = np.argsort(rank)
        ranked = rank[order]
        new = np.concatenate([[False], ranked[1:] != ranked[:-1]])
        place = np.empty(n, np.uint64)
        place[order] = np.cumsum(new).astype(np.uint64)
        if sorted_by >= depth or new.sum() == n - 1:
            return order
        behind = np.zeros(n, np.uint64)
        behind[: n - sorted_by] = place[sorted_by:] + np.uint64(1)
        rank = (place << np.uint64(32)) | behind
        sorted_by *= 2


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Places of ``text`` where a string of ``length`` bytes starts that also starts elsewhere.

    ``text`` is made of stretches with a zero byte before each and at the end; strings with a
    zero don't count.
    """
    n = len(text)
    order = _suffix_order(text, length)
    first = text[order]
    last = text[order - 1]  # the transform: the byte before each suffix
    by_last = np.argsort(last, kind="stable")
    extended = np.empty(n, np.int64)  # the row of a suffix with its byte before it put in front
    extended[by_last] = np.arange(n)
    before = np.full(n, -1, np.int64)  # the row above that has the same byte before it
    same = last[by_last[1:]] == last[by_last[:-1]]
    before[by_last[1:][same]] = by_last[:-1][same]

    opens = np.concatenate([[True], first[1:] != first[:-1]])  # rows where an interval begins
    begin = np.zeros(n, np.int64)  # the beginning of each row's interval, as far as it matters
    end = np.zeros(n + 1, np.int64)  # the end of an interval, by its beginning
    end[0] = n
    fresh = np.flatnonzero(opens)[1:]
    for _ in range(1, length):
        if not len(fresh):
            break
        split = np.unique(begin[fresh])  # intervals that the new beginnings cut up
        sizes = end[split] - split
        rows = np.repeat(split - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        old = np.repeat(split, sizes)
        starts = np.union1d(split, fresh)
        now = starts[np.cumsum(opens[rows]) - 1] if len(rows) else rows
        ends = end[split]
        end[starts] = np.append(starts[1:], n)
        end[starts[np.searchsorted(starts, ends) - 1]] = ends
        begin[rows] = now
        # a row whose like above it was in the same interval until now: put the byte in front of both
        above = before[rows]
        parted = extended[rows[(above >= old) & (above < now)]]
        fresh = np.sort(parted[~opens[parted]])
        opens[fresh] = True
    alone = opens & np.append(opens[1:], True)
    found = np.sort(order[~alone])
    zeros = np.concatenate([np.flatnonzero(text == 0), [n]])
    return found[zeros[np.searchsorted(zeros, found)] - found >= length]


def _covered(starts: np.ndarray, length: int) -> list[int]:
    """Beginnings and ends, in turn, of the bytes under strings of ``length`` at sorted ``starts``."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(starts[1:] > starts[:-1] + length)
    begins, ends = np.append(starts[0], starts[gaps + 1]), np.append(starts[gaps], starts[-1]) + length
    return np.stack([begins, ends], axis=1).reshape(-1).tolist()


def _marked(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows with their text and a mark that, with the id, stands for the text."""
    text = text_or_empty(text_col)
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("name"),
        F.xxhash64(text, F.col(id_col).isNull()).alias("mark"),
        text.alias("text"),
    )


def repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte spans ``(name, mark, spans)`` of the texts that have any; see ``_marked`` for the first two."""
    texts = _marked(docs, id_col, text_col)

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, mark, text in zip(batch["name"], batch["mark"], batch["text"]):
                raw = text.encode("utf-8", "replace")
                for key, start, many, again in keyed_stretches(np.frombuffer(raw, np.uint8), length):
                    content = hashlib.blake2b(raw[start : start + many + length - 1], digest_size=16).digest()
                    rows.append((key, content, name, mark, start, many, again))
                    if len(rows) >= 100_000:
                        yield pd.DataFrame(rows, columns=["key", "content", "name", "mark", "start", "many", "again"])
                        rows = []
            yield pd.DataFrame(rows, columns=["key", "content", "name", "mark", "start", "many", "again"])

    runs = stored(
        texts.select("name", "mark", "text").mapInPandas(
            stretches, "key long, content binary, name string, mark long, start long, many long, again boolean"
        ),
        "stretches",
    )
    # One of each set of equal stretches is compared with the others of its key. A stretch that
    # is alone with its key and doesn't repeat itself holds nothing that occurs elsewhere.
    kinds = runs.groupBy("key", "content").agg(
        F.count("*").alias("copies"), F.max("again").alias("again"), F.min(F.struct("name", "mark", "start", "many")).alias("at")
    )
    kinds = stored(kinds, "stretch_kinds")
    keys = kinds.groupBy("key").agg(F.sum("copies").alias("n"), F.count("*").alias("kinds"), F.max("again").alias("repeats"))
    keys = stored(keys.where("n > 1 or repeats"), "repeated_keys")
    compared = kinds.join(keys.where("kinds > 1 or repeats").select("key"), "key").select("key", "content", "copies", "at.*")
    wanted = compared.groupBy("name", "mark").agg(F.collect_list(F.struct("key", "content", "copies", "start", "many")).alias("pieces"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, pieces in zip(batch["text"], batch["pieces"]):
                raw = text.encode("utf-8", "replace")
                for p in pieces:
                    rows.append((p["key"], p["content"], p["copies"], raw[p["start"] : p["start"] + p["many"] + length - 1]))
            yield pd.DataFrame(rows, columns=["key", "content", "copies", "bytes"])

    single = texts.join(wanted, ["name", "mark"]).select("text", "pieces")
    pieces = single.mapInPandas(cut, "key long, content binary, copies long, bytes binary").dropDuplicates(["key", "content"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compare whole keys, gathered to blocks; rows come sorted by key."""
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            size += int(batch["bytes"].str.len().sum())
            if size >= _BLOCK:
                rows = pd.concat(held, ignore_index=True)
                open_key = (rows["key"] == rows["key"].iloc[-1]).to_numpy()
                held = [rows[open_key]]
                size = int(held[0]["bytes"].str.len().sum())
                yield from blocks(rows[~open_key])
        if held:
            yield from blocks(pd.concat(held, ignore_index=True))

    def blocks(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        ends = np.cumsum(rows["bytes"].str.len().to_numpy(np.int64))
        keys = rows["key"].to_numpy()
        start = 0
        while start < len(rows):
            stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + _BLOCK)) + 1
            while stop < len(rows) and keys[stop] == keys[stop - 1]:
                stop += 1
            yield search(rows.iloc[start:stop])
            start = stop

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        contents = rows["bytes"].to_list()
        # zero bytes of the texts share a value with 255, which UTF-8 never has
        joined = b"\x00" + b"\x00".join(c.replace(b"\x00", b"\xff") for c in contents) + b"\x00"
        found = repeated_starts(np.frombuffer(joined, np.uint8), length)
        begins = np.cumsum([1] + [len(c) + 1 for c in contents])
        cuts = np.searchsorted(found, begins)
        spans = [_covered(found[a:b] - at, length) for a, b, at in zip(cuts[:-1], cuts[1:], begins)]
        return pd.DataFrame({"key": rows["key"].to_numpy(), "content": rows["content"].to_numpy(), "found": spans})

    sorted_pieces = pieces.repartition("key").sortWithinPartitions("key")
    found = stored(sorted_pieces.mapInPandas(compare, "key long, content binary, found array<long>"), "found")
    # Copies of a whole stretch repeat all of it.
    copied = kinds.where("copies > 1").select("key", "content")
    places = runs.select("key", "content", "name", "mark", "start", "many")
    whole = places.join(copied, ["key", "content"]).select("name", "mark", F.array(F.col("start"), F.col("start") + F.col("many") + (length - 1)).alias("span"))
    inner = places.join(found.where(F.size("found") > 0), ["key", "content"]).select(
        "name", "mark", F.transform("found", lambda at: at + F.col("start")).alias("span")
    )
    spans = stored(whole.union(inner), "spans")
    # Rows that repeat both id and text give the same spans, so they can share them.
    return spans.groupBy("name", "mark").agg(F.sort_array(F.collect_set("span")).alias("spans"))


def merged_spans(spans: list[np.ndarray]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; spans that touch become one."""
    flat = sorted((int(a), int(b)) for span in spans for a, b in zip(span[::2], span[1::2]))
    out: list[tuple[int, int]] = []
    for start, end in flat:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes under strings that occur again, anywhere in the corpus.

    Columns: ``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``, the
    number of separate stretches removed. All occurrences go, the first one too. Null is the
    empty text. Cuts are made between bytes, so ``kept`` need not be valid UTF-8.
    """

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            raw = text.encode("utf-8", "replace")
            cuts = merged_spans(own) if own is not None else []
            edges = [0, *[x for cut in cuts for x in cut], len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((kept, len(raw), len(raw) - len(kept), len(cuts)))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    spans = repeated_spans(docs, length, id_col, text_col)
    texts = _marked(docs, id_col, text_col).join(spans, ["name", "mark"], "left")
    return texts.select("doc_id", remove("text", "spans").alias("r")).select("doc_id", "r.*")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is made of passages of 400 bytes or more that occur again."""
    found = without_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
