"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model is compiled into one machine: its normaliser's rules, the pieces, and the byte
fallback for characters without a piece. Encoding composes the machine with a text and
takes the shortest path in the tropical semiring, where weights add up and the smallest
sum wins.

The weight of a piece of a unigram model is its negated score. In a BPE model, weights lie
between pieces: the arc from one piece to the next weighs nothing where merging would leave
a boundary between the two, and infinity where it would not; so one path alone weighs
nothing, the segmentation that merging gives. Pieces never go on after a space, so paths
are found once per word and remembered for as long as a Python worker lives.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from dockyard.sources.tables import read_table

MARK = "\N{LOWER ONE EIGHTH BLOCK}"
#: Words whose paths a worker remembers before it starts to forget those not seen lately, the
#: longest of them, and pairs of pieces whose arcs it remembers. All take some 100 MB at most.
REMEMBERED, LONGEST_REMEMBERED = 150_000, 64
#: Text that is encoded and decoded at once, beside one text of any length.
PART_BYTES = 4 << 20
#: How much worse than the worst piece a unigram model takes a character without one.
UNKNOWN_PENALTY = 10.0


def _last_merge(piece: str, merge_rank: dict[str, float]) -> tuple[str, str] | None:
    """The two parts whose merge completes ``piece``; None if merging never gets there."""
    parts = list(piece)
    while len(parts) > 2:
        ranks = [merge_rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
        at = ranks.index(min(ranks))
        if ranks[at] > merge_rank[piece]:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1])


def normaliser_rules(charsmap: bytes) -> dict[str, str]:
    """What a model's normaliser puts in place of which characters.

    The map starts with the size of a double-array trie, whose leaves hold places in the
    texts behind it. A unit has its label in the low byte, a flag for a leaf at bit 8, and the
    way to its children above.
    """
    if not charsmap:
        return {}
    size = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap, "<u4", size // 4, 4).astype(np.int64)
    texts = charsmap[4 + size :]
    children = (units >> 10) << ((units & 512) >> 6)
    labels = units & 0x800000FF
    letters = np.arange(1, 256)
    rules, open_ = {}, [(b"", int(children[0]))]
    while open_:
        key, node = open_.pop()
        places = node ^ letters
        inside = places < units.size
        for letter in letters[inside][labels[places[inside]] == letters[inside]].tolist():
            unit = node ^ letter
            below, longer = unit ^ int(children[unit]), key + bytes([letter])
            if units[unit] >> 8 & 1:
                value = int(units[below]) & 0x7FFFFFFF
                rules[longer.decode()] = texts[value : texts.index(b"\0", value)].decode()
            open_.append((longer, below))
    return rules


def compile_model(model_file: str | bytes) -> SimpleNamespace:
    """The transducer of a BPE or unigram model (a file or its bytes): plain tables that can travel to the tasks."""
    if isinstance(model_file, str):
        with open(model_file, "rb") as file:
            model_file = file.read()
    model = sentencepiece_model_pb2.ModelProto.FromString(model_file)
    kind, spec = model.trainer_spec, model.normalizer_spec
    types = {t: [(p.piece, i) for i, p in enumerate(model.pieces) if p.type == t] for t in range(1, 7)}
    ids = dict(types[1])
    bytes_ = {p: i for p, i in types[6]}
    if kind.model_type not in (kind.UNIGRAM, kind.BPE) or len(bytes_) != 256 or types[4]:
        raise ValueError("only BPE and unigram models with byte fallback and without symbols of their own are supported")
    if not spec.escape_whitespaces or kind.treat_whitespace_as_suffix or any(MARK in p.lstrip(MARK) for p in ids):
        raise ValueError("pieces that go on after a space are not supported")
    byte = [bytes_[f"<0x{b:02X}>"] for b in range(256)]
    surface = [b""] * len(model.pieces)
    for p, i in ids.items():
        surface[i] = p.replace(MARK, " ").encode()
    for b, i in enumerate(byte):
        surface[i] = bytes([b])
    score = {p: model.pieces[i].score for p, i in ids.items()}
    unigram = kind.model_type == kind.UNIGRAM
    ranks = {} if unigram else {p: -s for p, s in score.items() if len(p) > 1}
    parts = {p: merge for p in ranks if (merge := _last_merge(p, ranks))}
    longer = [p for p in ids if len(p) > 1] if unigram else parts
    lengths: dict[str, set[int]] = {}
    for p in longer:
        lengths.setdefault(p[:3], {1}).add(len(p))
    for start, known in lengths.items():
        if start[:2] in longer:
            known.add(2)
    joined = {c for p in longer for c in p}
    rules = normaliser_rules(spec.precompiled_charsmap)
    heads: dict[str, int] = {}
    for source in rules:
        heads[source[0]] = max(heads.get(source[0], 0), len(source))
    return SimpleNamespace(
        id=ids,
        byte=byte,
        score=score if unigram else None,
        rank={p: ranks[p] for p in parts},
        parts=parts,
        lengths={start: sorted(known, reverse=True) for start, known in lengths.items()},  # by a piece's first characters, up to three
        surface=surface,
        alone="".join(c for c in map(chr, range(32)) if c not in joined),
        rules=rules,
        heads=heads,  # longest rule by first character
        tidy=spec.remove_extra_whitespaces,
        front=MARK if spec.add_dummy_prefix else "",
    )


class Encoder:
    """Shortest paths through a transducer, remembered per word."""

    def __init__(self, machine: SimpleNamespace):
        self.machine = machine
        self.rims: dict = {}
        self.arcs: dict[tuple[str, str], bool] = {}
        self.paths: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        alone = re.escape(machine.alone)
        self.ruled = re.compile("[" + re.escape("".join(machine.heads)) + "]") if machine.heads else None
        self.unknown = min(machine.score.values()) - UNKNOWN_PENALTY if machine.score else 0.0
        self.word = re.compile(f"{MARK}*[^{MARK}{alone}]+|{MARK}+|[{alone}]" if alone else f"{MARK}*[^{MARK}]+|{MARK}+")

    def _rim(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts that lie at one end of ``piece`` while it is merged, each with the rank that ends it."""
        if (piece, side) not in self.rims:
            found, until, part = [], np.inf, piece
            while True:
                found.append((part, until))
                if len(part) == 1:
                    break
                until, part = self.machine.rank[part], self.machine.parts[part][side]
            self.rims[piece, side] = found
        return self.rims[piece, side]

    def _apart(self, left: str, right: str) -> bool:
        """Whether the arc from ``left`` to ``right`` weighs nothing: no merge crosses their boundary in time.

        Of equal merges the left one goes first.
        """
        rank, right_rim, apart = self.machine.rank.get, self._rim(right, 0), True
        for a, a_until in self._rim(left, 1):
            for b, b_until in right_rim:
                merged = rank(a + b)
                if merged is not None and merged < a_until and merged <= b_until:
                    apart = False
        self.arcs[left, right] = apart
        return apart

    def normalised(self, text: str) -> str:
        """``text`` with the model's rules applied, the longest at each place, and spaces made visible."""
        machine = self.machine
        if self.ruled:
            done, at = [], 0
            while found := self.ruled.search(text, at):
                begin = found.start()
                done.append(text[at:begin])
                for end in range(min(begin + machine.heads[text[begin]], len(text)), begin, -1):
                    if text[begin:end] in machine.rules:
                        done.append(machine.rules[text[begin:end]])
                        break
                else:
                    end = begin + 1
                    done.append(text[begin])
                at = end
            text = "".join([*done, text[at:]])
        if machine.tidy:
            text = re.sub(" +", " ", text).strip(" ")
        return text and machine.front + text.replace(" ", MARK)

    def _scored(self, word: str) -> list[str]:
        """The pieces of ``word`` whose weights add up to the least."""
        score, lengths, n = self.machine.score, self.machine.lengths, len(word)
        best, back = [0.0] + [-np.inf] * n, [0] * (n + 1)
        for at in range(n):
            for length in lengths.get(word[at : at + 3]) or lengths.get(word[at : at + 2], (1,)):
                end = at + length
                own = score.get(word[at:end], self.unknown if length == 1 else None) if end <= n else None
                if own is not None and best[at] + own > best[end]:
                    best[end], back[end] = best[at] + own, at
        path, end = [], n
        while end:
            path.append(word[back[end] : end])
            end = back[end]
        return path[::-1]

    def path(self, word: str) -> bytes:
        """Piece ids of one word, as 32-bit integers."""
        ids: list[int] = []
        for piece in self._scored(word) if self.machine.score else self._merged(word):
            known = self.machine.id.get(piece)
            ids += [known] if known is not None else [self.machine.byte[b] for b in piece.encode()]
        return array("i", ids).tobytes()

    def _merged(self, word: str) -> list[str]:
        """The pieces of ``word`` between which all arcs weigh nothing.

        No path weighs less than nothing, so the search follows weightless arcs, long
        pieces first, and ends with the first path that reaches the end. A place from
        which none did is not tried again.
        """
        machine, arcs, n = self.machine, self.arcs, len(word)
        rank, lengths = machine.rank, machine.lengths
        path, last, at, stuck, below = [], "", 0, set(), n + 1
        while at < n:
            for length in lengths.get(word[at : at + 3]) or lengths.get(word[at : at + 2], (1,)):
                end = at + length
                if length >= below or end > n or end in stuck:
                    continue
                piece = word[at:end]
                if length > 3 and piece not in rank:
                    continue
                if at:
                    apart = arcs.get((last, piece))
                    if not (self._apart(last, piece) if apart is None else apart):
                        continue
                path.append(piece)
                last, at, below = piece, end, n + 1
                break
            else:
                stuck.add(at)
                below = len(path.pop())
                at -= below
                last = path[-1] if path else ""
        return path

    def encode(self, text: str) -> bytes:
        """Piece ids of a text, as 32-bit integers; none for an empty text."""
        if len(self.paths) > REMEMBERED:
            self.paths, self.older = {}, self.paths
        if len(self.arcs) > REMEMBERED:
            self.arcs = {}
        found, paths = self.word.findall(self.normalised(text)), self.paths
        long = {}
        for word in set(found).difference(paths):
            (paths if len(word) <= LONGEST_REMEMBERED else long)[word] = self.older.get(word) or self.path(word)
        if long:
            return b"".join([long[w] if len(w) > LONGEST_REMEMBERED else paths[w] for w in found])
        return b"".join(map(paths.__getitem__, found))


def _lists(parts: list[bytes]) -> pa.Array:
    """An array of integer lists from their bytes."""
    ends = np.cumsum([0] + [len(p) // 4 for p in parts])
    values = pa.array(np.frombuffer(b"".join(parts), np.int32))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _texts(lists: pa.Array, machine: SimpleNamespace) -> pa.Array:
    """The texts that lists of piece ids stand for."""
    ids, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
    surface = machine.surface
    if machine.front:  # the first piece of a text is written without its space
        ids = ids.copy()
        ids[bounds[:-1][np.diff(bounds) > 0]] += len(surface)
        surface = surface + [s.removeprefix(b" ") for s in surface]
    surfaces = pa.array(surface, pa.binary()).take(pa.array(ids))
    joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, surfaces), b"")
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.as_py().decode("utf-8", "replace") for t in joined], pa.string())


def _parts(texts: pa.Array) -> list[pa.Array]:
    """``texts`` in slices of about ``PART_BYTES``, so that a batch's pieces never lie in memory several times over."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // PART_BYTES)) + 1).tolist(), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _encoder(machine: Broadcast) -> Callable[[pa.Array], pa.Array]:
    """Function from texts to lists of piece ids, whose encoder stays with the broadcast machine in each worker."""

    def encode(texts: pa.Array) -> pa.Array:
        compiled = machine.value
        if not hasattr(compiled, "encoder"):
            compiled.encoder = Encoder(compiled)
        return _lists([compiled.encoder.encode(t) for t in texts.to_pylist()])

    return encode


def with_pieces(docs: DataFrame, model_file: str, text_col: str = "text", out: str = "pieces") -> DataFrame:
    """``docs`` with the piece ids of ``text_col`` in the array column ``out``.

    The ids are those of the model's own encoding. NULL and empty texts have none. The
    compiled model, whose size the vocabulary bounds, is broadcast.
    """
    encode = _encoder(docs.sparkSession.sparkContext.broadcast(compile_model(model_file)))
    return docs.withColumn(out, F.arrow_udf(encode, "array<int>")(F.coalesce(text_col, F.lit(""))))


def with_text(docs: DataFrame, model_file: str, pieces_col: str = "pieces", out: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids in ``pieces_col`` stand for; NULL gives an empty text.

    Bytes that are not UTF-8 become replacement characters, as in the model's own decoder.
    """
    machine = docs.sparkSession.sparkContext.broadcast(compile_model(model_file))

    def decode(lists: pa.Array) -> pa.Array:
        return _texts(lists, machine.value)

    return docs.withColumn(out, F.arrow_udf(decode, "string")(F.coalesce(pieces_col, F.array().cast("array<int>"))))


def encoded_documents(docs: DataFrame, model_file: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``pieces``, ``n_pieces`` and ``round_trip`` in place of the text.

    ``round_trip`` says whether the pieces decode to the same text, which the encoding task
    itself checks. Columns that already have one of these names are replaced.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    machine = docs.sparkSession.sparkContext.broadcast(compile_model(model_file))
    encode = _encoder(machine)

    def part(texts: pa.Array) -> pa.Array:
        lists = encode(texts)
        same = pc.equal(_texts(lists, machine.value), texts.cast(pa.string()))
        return pa.StructArray.from_arrays([lists, same], ["pieces", "same"])

    def both_ways(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([part(t) for t in _parts(texts)])

    made = ["pieces", "n_pieces", "round_trip"]
    kept = [c for c in docs.columns if c not in (text_col, *made)]
    found = F.arrow_udf(both_ways, "struct<pieces:array<int>,same:boolean>")(F.coalesce(text_col, F.lit("")))
    inner = docs.select(*[F.col(c).alias(f"_c{i}") for i, c in enumerate(kept)], found.alias("found"))
    return inner.select(*inner.columns[:-1], "found.pieces", F.size("found.pieces"), "found.same").toDF(*kept, *made)


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, their number, and whether decoding gives the text back.

    ``model_file`` defaults to the BPE model in the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encoded_documents(docs, model_file)
