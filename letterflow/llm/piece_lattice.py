"""SentencePiece encoding and decoding with a relational lattice.

Texts are cut into words wherever two characters meet that stand side by side in no piece of
the vocabulary.  No piece reaches over these places, so each distinct word is segmented once
for the whole corpus.  All its substrings up to the longest piece are
joined to the piece table; the hits are the edges of the word's lattice, and a fold over the
edges leaves one path.  Characters without a piece become byte pieces.

The words' ids then go back to the texts: documents are dealt into bundles of a few
megabytes, and each bundle gets the words that stand in it.  On these ways texts are compressed,
and a bundle's words travel in lists whose order both ends know, so that ids need no key.

The path of a unigram vocabulary is the cheapest one by its scores (Viterbi).  A BPE vocabulary
has no costs that would give its segmentation; there the fold takes the edges in the order of
their scores and merges what stands side by side.  Decoding gives the text back exactly.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from letterflow.llm.word_hashes import slices, span_hashes

#: The lattice of a longer word would outgrow one number a place; the model itself encodes those.
WORD_BYTES = 60
BUNDLE_BYTES = 1 << 23
#: Parts of the distinct words for each bundle.  More make smaller tasks, but also shorter lists of words.
LATTICE_PARTS = 2
#: Costs are whole numbers, 4096 to the unit.
COST_UNIT = 4096
BYTE_COST = 20 * COST_UNIT


def vocabulary(model: str) -> list[bytes]:
    """What every id of a model file decodes to; control pieces are empty."""
    pieces = SentencePieceProcessor(model_file=model)
    return [b"" if pieces.is_control(i) or pieces.is_unknown(i)
            else bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace("\u2581", " ").encode() for i in range(len(pieces))]


def neighbours(vocab: list[bytes]) -> np.ndarray:
    """Which two bytes stand side by side in a piece, or may do so inside a character."""
    out = np.zeros((256, 256), dtype=bool)
    for piece in vocab:
        data = np.frombuffer(piece, np.uint8)
        out[data[:-1], data[1:]] = True
    out[:, 0x80:0xC0] = True
    return out


def piece_table(spark: SparkSession, model: str) -> tuple[DataFrame, int, bool]:
    """``(piece, id, cost)`` of a model's ordinary pieces, the id of its first byte piece, and
    whether it is a BPE model, whose scores are whole numbers; its costs are the order of merges."""
    pieces = SentencePieceProcessor(model_file=model)
    scores = {i: pieces.get_score(i) for i in range(len(pieces))
              if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))}
    merges = all(score == int(score) for score in scores.values())
    order = {score: at for at, score in enumerate(sorted(set(scores.values()), reverse=True))}
    rows = [(pieces.id_to_piece(i).replace("\u2581", " "), i, order[score] if merges else round(-COST_UNIT * score))
            for i, score in scores.items()]
    return spark.createDataFrame(rows, "piece string, id int, cost long"), pieces.piece_to_id("<0x00>"), merges


def _prefixed(texts: pa.Array) -> pa.Array:
    """Every text that isn't empty gets the space that SentencePiece puts before it."""
    texts = texts.cast(pa.large_string()).fill_null("")
    spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
    return pc.if_else(pc.equal(texts, ""), texts, spaced)


def word_starts(data: np.ndarray, offsets: np.ndarray, together: np.ndarray) -> np.ndarray:
    """Where the words of a slice start; ``together`` comes from :func:`neighbours`."""
    if not len(data):
        return np.zeros(0, np.int64)
    begins = np.append(True, ~together[data[:-1], data[1:]])
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(begins)


def _words(texts: pa.Array, together: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: its bytes, where its words start, their hashes, and each row's first word."""
    for row in range(0, len(texts), 256):
        for _, _, data, offsets in slices(_prefixed(texts.slice(row, 256))):
            starts = word_starts(data, offsets, together)
            hashes = span_hashes(data, starts, np.append(starts[1:], len(data))[:len(starts)], fold_case=False)
            yield data, starts, hashes, np.searchsorted(starts, offsets)


def _edges(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """Every piece in every word from character ``start`` up to ``end``, and every single character."""
    longest, n = pieces.agg(F.max(F.length("piece"))).first()[0] or 1, F.length("word")
    return (words.select("*", F.xxhash64("word").alias("code"), F.explode(F.sequence(F.lit(0), n - 1)).alias("start"))
            .select("*", F.explode(F.sequence(F.col("start") + 1, F.least(n, F.col("start") + longest))).alias("end"))
            .withColumn("piece", F.expr("substring(word, start + 1, end - start)"))
            .join(F.broadcast(pieces), "piece", "left").where("id is not null or end = start + 1"))


def _ids(path: str, id_of, start_of, first_byte: int) -> Column:
    """The ids of a path's edges; a character without a piece gives one for each of its bytes."""
    code = lambda e: F.hex(F.encode(F.substring("word", start_of(e) + 1, F.lit(1)), "UTF-8"))
    as_bytes = lambda e: F.transform(
        F.sequence(F.lit(1), F.length(code(e)) - 1, F.lit(2)),
        lambda i: F.conv(F.substring(code(e), i, F.lit(2)), 16, 10).cast("int") + first_byte)
    return F.when(F.exists(path, lambda e: id_of(e) == 0), F.flatten(F.transform(
        path, lambda e: F.when(id_of(e) == 0, as_bytes(e)).otherwise(F.array((id_of(e) - 1).cast("int")))))
    ).otherwise(F.transform(path, lambda e: (id_of(e) - 1).cast("int")))


def merge_words(words: DataFrame, pieces: DataFrame, first_byte: int) -> DataFrame:
    """Add ``ids`` to distinct words as a BPE vocabulary merges them; ``cost`` is the order.

    An edge is one long: its order, end, length and id + 1, or 0 for byte pieces.  The fold keeps
    the places where the word is still cut, one bit each.  An edge merges two neighbours if the
    word is cut at its ends and at one place between them.  The path is the edges without a cut inside."""
    edge = F.expr("shiftleft(coalesce(cost, 0L), 32) + shiftleft(cast(end as long), 26)"
                  " + shiftleft(cast(end - start as long), 20) + coalesce(id + 1, 0)")
    grouped = _edges(words, pieces).groupBy("code", *words.columns).agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    size = "cast(shiftright(e, 20) & 63 as int)"
    start = f"cast((shiftright(e, 26) & 63) - (shiftright(e, 20) & 63) as int)"
    ends, all_places = f"shiftleft(shiftleft(1L, {size}) + 1, {start})", f"shiftleft(shiftleft(2L, {size}) - 1, {start})"
    path = F.expr(f"""aggregate(edges, shiftleft(2L, length(word)) - 1,
        (cuts, e) -> if(bit_count(cuts & {all_places}) = 3 and (cuts & {ends}) = {ends}, cuts & ~{all_places} | {ends}, cuts),
        cuts -> array_sort(transform(filter(edges, e -> (cuts & {all_places}) = {ends}), e -> e & 4294967295L)))""")
    bits = lambda e, shift, n: F.shiftright(e, shift).bitwiseAND(F.lit((1 << n) - 1))
    ids = _ids("path", lambda e: bits(e, 0, 20), lambda e: (bits(e, 26, 6) - bits(e, 20, 6)).cast("int"), first_byte)
    return grouped.select(*words.columns, path.alias("path")).select(*words.columns, ids.alias("ids"))


def encode_words(words: DataFrame, pieces: DataFrame, first_byte: int) -> DataFrame:
    """Add ``ids`` to distinct words by the cheapest path; ``pieces`` is a vocabulary, small at any
    input size.

    An edge is one long: its end, cost, start and id + 1, or 0 for byte pieces.  Sorted edges
    thus come by rising end, and a fold can settle one place after the other.  What it keeps
    of a place has the same form, with the cost of the whole way there."""
    n, bits = F.length("word"), lambda e, shift, size: F.shiftright(e, shift).bitwiseAND(F.lit((1 << size) - 1))
    end_of, start_of = lambda e: F.shiftright(e, 56).cast("int"), lambda e: bits(e, 20, 6).cast("int")
    id_of, cost_of = lambda e: e.bitwiseAND(F.lit((1 << 20) - 1)), lambda e: e.bitwiseAND(F.lit((1 << 56) - (1 << 26)))
    edge = (F.col("end") * F.lit(1 << 56) + F.coalesce("cost", F.octet_length("piece") * BYTE_COST) * F.lit(1 << 26)
            + F.col("start") * F.lit(1 << 20) + F.coalesce(F.col("id") + 1, F.lit(0)))

    def step(at, e):
        """Either one more way to the current place, or the first one to the next."""
        here = end_of(at["best"])
        before = F.when(start_of(e) == here, at["best"]).otherwise(F.get(at["settled"], start_of(e)))
        way = cost_of(before) + e
        return F.when(end_of(e) == here, F.struct(at["settled"].alias("settled"), F.least(at["best"], way).alias("best"))
                      ).otherwise(F.struct(F.array_append(at["settled"], at["best"]).alias("settled"), way.alias("best")))

    none = F.array().cast("array<bigint>")
    reached = F.aggregate("edges", F.struct(none.alias("settled"), F.lit(0).cast("bigint").alias("best")), step,
                          lambda at: F.array_append(at["settled"], at["best"]))
    path = F.aggregate(
        F.reverse(F.slice(reached, F.lit(2), n)), F.struct(n.alias("at"), none.alias("path")),
        lambda back, e: F.when(end_of(e) == back["at"], F.struct(
            start_of(e).alias("at"), F.array_append(back["path"], e).alias("path"))).otherwise(back),
        lambda back: F.reverse(back["path"]))
    grouped = _edges(words, pieces).groupBy("code", *words.columns).agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    return grouped.select(*words.columns, path.alias("path")).select(
        *words.columns, _ids("path", id_of, start_of, first_byte).alias("ids"))


def loner(together: np.ndarray) -> str:
    """An ASCII character that joins no other, so that it only occurs as a word of its own."""
    joins = together[:128].copy()
    joins[:, 0x80:0xC0] = False
    return next(chr(b) for b in range(128) if not joins[b].any() and not together[:, b].any())


def whole_word_encoder(model: bytes, together: np.ndarray) -> Callable[[str], list[int]]:
    """A function that encodes single words with a serialised model.

    The library puts a space before its input.  A character that joins no other keeps it away.  It
    also takes U+2581 for a space; here that gives byte pieces, so that texts come back exactly."""
    pieces = SentencePieceProcessor(model_proto=model)
    guard = loner(together)
    skip = len(pieces.encode(guard))
    mark = [pieces.piece_to_id(f"<0x{b:02X}>") for b in "\u2581".encode()]

    def encode_word(word: str) -> list[int]:
        first, *others = [pieces.encode(guard + part)[skip:] for part in word.split("\u2581")]
        return first + [i for part in others for i in mark + part]

    return encode_word


def encode(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the piece ids of the whole text; none for a null or empty one.

    ``model`` is a file that the driver can read.  An existing column ``ids`` is replaced."""
    pieces, first_byte, merges = piece_table(docs.sparkSession, model)
    vocab, file = vocabulary(model), SentencePieceProcessor(model_file=model).serialized_model_proto()
    together, kind = neighbours(vocab), "<u2" if len(vocab) <= 1 << 16 else "<i4"
    docs = docs.drop("ids")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bundles = size // BUNDLE_BYTES + 1
    key = F.pmod(F.xxhash64(*[f"`{c}`" for c in docs.columns]), F.lit(bundles))
    parts, mark = LATTICE_PARTS * bundles, loner(together)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            small = [x and zlib.compress(x, 1) for x in batch[text].cast(pa.binary()).to_pylist()]
            yield batch.set_column(batch.schema.get_field_index(text), text, pa.array(small, pa.binary()))

    keyed = docs.withColumn("__bundle", key)
    packed = T.StructType([T.StructField(f.name, T.BinaryType()) if f.name == text else f for f in keyed.schema])
    dealt = keyed.mapInArrow(compress, packed).repartition(bundles, "__bundle")
    # Both uses of either shuffle read whole rows, so they have the same plan and it runs once; the
    # condition on the bundle holds for every row and keeps its column.
    lists = dealt.groupBy("__bundle").applyInArrow(
        lambda docs: _word_lists(docs, text, together, parts, mark),
        "__part long, __bundle long, words string").repartition(parts, "__part")
    word = F.explode(F.split("words", f"\\x{ord(mark):02x}"))
    words = (lists.select("__part", "__bundle", word.alias("word")).groupBy("__part", "word")
             .agg(F.min("__bundle").alias("least")).where("least >= 0")
             .select("__part", F.when(F.col("word") == "", mark).otherwise(F.col("word")).alias("word")))
    coded = (merge_words if merges else encode_words)(words, pieces, first_byte)
    found = lists.groupBy("__part").cogroup(coded.withColumnRenamed("__part", "part").groupBy("part")).applyInArrow(
        lambda lists, coded: _id_lists(lists, coded, mark, kind),
        "__part long, __bundle long, sizes binary, ids binary").repartition(bundles, "__bundle")
    schema = T.StructType([*docs.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return dealt.groupBy("__bundle").cogroup(found.groupBy("__bundle")).applyInArrow(
        lambda docs, found: _look_up(docs, found, text, together, file, kind), schema)


def _texts(column: pa.ChunkedArray) -> pa.Array:
    """Compressed texts as they were."""
    return pa.array([x and zlib.decompress(x) for x in column.to_pylist()], pa.binary()).view(pa.string())


def _spread(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin there and have these sizes, end to end."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)]


def _word_lists(docs: pa.Table, text: str, together: np.ndarray, parts: int, mark: str) -> pa.Table:
    """A bundle's distinct words but for long ones, in the order of their hashes, as one string for
    each part of the hashes.  ``mark`` stands between words; where it is a word, it is left out."""
    hashes, sizes, texts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint8)]
    for data, starts, found, _ in _words(_texts(docs[text]), together):
        values, first = np.unique(found, return_index=True)
        size = np.append(starts[1:], len(data))[first] - starts[first] if len(first) else first
        short = size <= WORD_BYTES
        hashes.append(values[short])
        sizes.append(size[short])
        texts.append(_spread(data, starts[first[short]], size[short]))
    size, data = np.concatenate(sizes), np.concatenate(texts)
    begins = np.cumsum(size) - size
    values, first = np.unique(np.concatenate(hashes), return_index=True)
    begins, size = begins[first], size[first]
    size = np.where((size == 1) & (data[begins] == ord(mark)), 0, size)
    # Every word takes the byte after it along, which becomes the mark.
    joined, ends = _spread(np.append(data, np.uint8(0)), begins, size + 1), np.cumsum(size + 1)
    joined[ends - 1] = ord(mark)
    part = ((values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    last = np.flatnonzero(np.append(part[1:] != part[:-1], True)[:len(part)])
    joined = np.delete(joined, ends[last] - 1)
    offsets = np.append(0, ends[last] - np.arange(1, len(last) + 1)).astype(np.int32)
    strings = pa.StringArray.from_buffers(len(last), pa.py_buffer(offsets), pa.py_buffer(joined))
    bundle = pa.array(np.full(len(last), docs["__bundle"][0].as_py()), pa.int64())
    return pa.table({"__part": pa.array(part[last]), "__bundle": bundle, "words": strings})


def _id_lists(lists: pa.Table, coded: pa.Table, mark: str, kind: str) -> pa.Table:
    """For every list of words how many ids each of them has, and the ids end to end."""
    known, ids = coded["word"].combine_chunks(), coded["ids"].combine_chunks()
    known = pc.if_else(pc.equal(known, mark), "", known)
    values, sizes = pc.list_flatten(ids).to_numpy(), pc.list_value_length(ids).to_numpy().astype(np.int64)
    words = pc.split_pattern(lists["words"].combine_chunks(), pattern=mark)
    at = pc.index_in(pc.list_flatten(words), value_set=known).to_numpy()
    size = sizes[at]
    found = _spread(values.astype(kind), (np.cumsum(sizes) - sizes)[at], size)
    n_words = np.append(0, np.cumsum(pc.list_value_length(words).to_numpy()))
    n_bytes = np.append(0, np.cumsum(size))[n_words] * found.itemsize

    def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.BinaryArray.from_buffers(
            pa.binary(), len(lists), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])

    return lists.drop_columns(["words"]).append_column("sizes", cut(size.astype(np.uint8), n_words)).append_column(
        "ids", cut(found, n_bytes))


def _look_up(docs: pa.Table, found: pa.Table, text: str, together: np.ndarray, model: bytes, kind: str) -> pa.Table:
    """Put the words' ids together for every text of a bundle."""
    texts, long = _texts(docs[text]), {}
    encoder = functools.cache(lambda: whole_word_encoder(model, together))
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for data, starts, own, at in _words(texts, together):
        ends = np.append(starts[1:], len(data))[:len(starts)]
        for i in np.flatnonzero(ends - starts > WORD_BYTES).tolist():
            if int(own[i]) not in long:
                long[int(own[i])] = encoder()(data[starts[i]:ends[i]].tobytes().decode())
        hashes.append(own)
        rows.append(np.diff(at))
    keys, word = np.unique(np.concatenate(hashes), return_inverse=True)
    # The lists hold all short words in the order of their hashes; the long ones come after them.
    found, extra = found.sort_by("__part"), [long[h] for h in sorted(long)]
    is_long = np.isin(keys, np.array(sorted(long), np.uint64))
    order = np.concatenate((np.flatnonzero(~is_long), np.flatnonzero(is_long)))
    sizes, begins = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    listed = np.concatenate((np.frombuffer(b"".join(found["sizes"].to_pylist()), np.uint8), [len(x) for x in extra])).astype(np.int64)
    sizes[order], begins[order] = listed, np.cumsum(listed) - listed
    values = np.concatenate([np.frombuffer(b"".join(found["ids"].to_pylist()), kind), *extra]).astype(np.int32)
    out, first = [np.zeros(0, np.int32)], 0
    for own in hashes:
        part = word[first:first + len(own)]
        out.append(_spread(values, begins[part], sizes[part]))
        first += len(own)
    ends = np.append(0, np.cumsum(sizes[word]))[np.cumsum(np.concatenate(rows))].astype(np.int32)
    ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(out), pa.int32()))
    return docs.set_column(docs.schema.get_field_index(text), text, texts).drop_columns(["__bundle"]).append_column("ids", ids)


def decode(encoded: DataFrame, model: str, into: str = "decoded") -> DataFrame:
    """Add the text that ``ids`` stand for; no ids give an empty text."""
    vocab = vocabulary(model)
    sizes = np.array([len(piece) for piece in vocab], dtype=np.int64)
    begins, pieces = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(vocab), np.uint8)

    def texts(lists: pa.Array) -> pa.Array:
        """All bytes of a few texts, gathered at once; each lacks its first, the added space."""
        ids = pc.list_flatten(lists).to_numpy()
        cuts = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy()))
        ends = np.append(0, np.cumsum(sizes[ids]))
        data = pieces[np.arange(ends[-1]) + np.repeat(begins[ids] - ends[:-1], sizes[ids])]
        offsets = ends[cuts]
        keep = np.ones(len(data), dtype=bool)
        keep[offsets[:-1][np.diff(offsets) > 0]] = False
        offsets = np.append(0, np.cumsum(np.maximum(np.diff(offsets) - 1, 0)))
        found = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(lists), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])])
        try:
            return found.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:  # ids that no text has, such as half a character
            return pa.array([x.as_py().decode("utf-8", "replace") for x in found], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, texts(part["ids"])], names=[*part.schema.names, into])

    encoded = encoded.drop(into)
    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField(into, T.StringType())]))
