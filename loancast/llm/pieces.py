"""SentencePiece tokenisation on the Tokenizers library.

The model file is read as the protobuf it is, and its normaliser, white-space
marker, scores and byte fallback are rebuilt as a Tokenizers pipeline, which
encodes whole batches on several threads. ``parity`` compares the result with
the SentencePiece library itself.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from loancast.llm.scratch import with_small_batches

MARK = "▁"
WORD = f"{MARK}*[^{MARK}]+|{MARK}+"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
# Distinct words whose ids a task remembers before it starts anew, and the
# characters of text it looks through for new ones at a time.
WORDS = 1 << 18
CHUNK_CHARS = 1 << 20


def read_model(path: str) -> sentencepiece_model_pb2.ModelProto:
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        proto.ParseFromString(f.read())
    if not proto.normalizer_spec.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("only models that mark white space in front of words are supported")
    return proto


def _model(proto: sentencepiece_model_pb2.ModelProto) -> models.Model:
    pieces, fallback = proto.pieces, proto.trainer_spec.byte_fallback
    unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
    if proto.trainer_spec.model_type == UNIGRAM:
        return models.Unigram([(p.piece, p.score) for p in pieces], unknown, byte_fallback=fallback)
    if proto.trainer_spec.model_type != BPE:
        raise ValueError(f"model type {proto.trainer_spec.model_type} is not supported")
    scores = {p.piece: (-p.score, i) for i, p in enumerate(pieces) if p.type in (NORMAL, USER_DEFINED)}
    merges = []
    for piece, (cost, i) in scores.items():
        # Of pieces with equal scores the leftmost in the text wins, which then keeps growing: longest left part first.
        merges += [(cost, -k, i, piece[:k], piece[k:]) for k in range(1, len(piece)) if piece[:k] in scores and piece[k:] in scores]
    ids = {p.piece: i for i, p in enumerate(pieces)}
    return models.BPE(ids, [(a, b) for *_, a, b in sorted(merges)], unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback)


def load(path: str) -> Tokenizer:
    """A tokenizer that encodes and decodes like the SentencePiece model at ``path``."""
    proto = read_model(path)
    normal = proto.normalizer_spec
    steps = [normalizers.Precompiled(normal.precompiled_charsmap)] if normal.precompiled_charsmap else []
    if normal.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(r"^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if normal.add_dummy_prefix:
        # Nothing is put before an empty text.
        steps.append(normalizers.Replace(Regex(r"\A(?=[\s\S])"), MARK))
    tokenizer = Tokenizer(_model(proto))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    if not any(MARK in p.piece.lstrip(MARK) for p in proto.pieces):
        # No piece runs over a word's end, so words can be encoded one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(WORD), "isolated")
    tokenizer.add_tokens([AddedToken(p.piece, normalized=True) for p in proto.pieces if p.type == USER_DEFINED])
    strip = [decoders.Strip(" ", 1, 0)] if normal.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer


def parity(path: str, texts: list[str]) -> list[int]:
    """Places in ``texts`` where ids or decoded text differ from the SentencePiece library's."""
    theirs, encoder = SentencePieceProcessor(model_file=path), Encoder(path)
    wanted = theirs.encode(texts, num_threads=1)
    return [i for i, (a, b) in enumerate(zip(encoder.encode(texts), wanted)) if a.tolist() != b or encoder.decode(b) != theirs.decode(b)]


def piece_bytes(proto: sentencepiece_model_pb2.ModelProto) -> list[bytes]:
    """What each id stands for in a text."""
    special = {UNKNOWN: lambda piece: proto.trainer_spec.unk_surface.encode(), CONTROL: lambda piece: b"", BYTE: lambda piece: bytes([int(piece[3:-1], 16)])}
    return [special.get(p.type, lambda piece: piece.replace(MARK, " ").encode())(p.piece) for p in proto.pieces]


codecs.register_error("replace-each-byte", lambda error: ("\ufffd", error.start + 1))


class Encoder:
    """Encodes texts with each distinct word encoded once, and decodes ids."""

    def __init__(self, path: str):
        proto, self.tokenizer = read_model(path), load(path)
        spec, self.bytes = proto.normalizer_spec, piece_bytes(proto)
        self.marked = {i for i, p in enumerate(proto.pieces) if spec.add_dummy_prefix and p.type in (NORMAL, USER_DEFINED) and p.piece.startswith(MARK)}
        self.normal: Callable[[str], str] = self.tokenizer.normalizer.normalize_str
        if spec.add_dummy_prefix and not spec.precompiled_charsmap and not spec.remove_extra_whitespaces:
            self.normal = lambda text: text and MARK + text.replace(" ", MARK)
        self.words = re.compile(WORD if self.tokenizer.pre_tokenizer else r"[\s\S]+").findall
        # Words arrive normalised and split.
        self.tokenizer.normalizer = normalizers.Sequence([])
        self.tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"(?!)"), "isolated")
        self.ids: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each text."""
        return chain.from_iterable(self.encode_parts(texts))

    def encode_parts(self, texts: Iterable[str] | pa.Array) -> Iterator[list[np.ndarray]]:
        """Ids of each text, none for null, some texts at a time; their new words are encoded together, on the library's threads."""
        some, chars = [], 0
        for text in texts:
            text = (text.as_py() if isinstance(text, pa.Scalar) else text) or ""
            if some and chars + len(text) > CHUNK_CHARS:
                yield self._encode(some)
                some, chars = [], 0
            some.append(text)
            chars += len(text)
        if some:
            yield self._encode(some)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.words(self.normal(text)) for text in texts]
        if len(self.ids) > WORDS:
            self.ids.clear()
        new = list(set(filterfalse(self.ids.__contains__, chain.from_iterable(split))))
        self.ids.update((word, np.array(e.ids, np.int32).tobytes()) for word, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)))
        return [np.frombuffer(b"".join(map(self.ids.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, with U+FFFD for each byte that is no UTF-8."""
        text = b"".join(map(self.bytes.__getitem__, ids))
        # Only a piece's own marker is the space put before the text.
        added = next((i in self.marked for i in ids if self.bytes[i]), False)
        return text[added:].decode(errors="replace-each-byte")


@lru_cache(maxsize=2)
def _encoder(path: str, threads: int) -> Encoder:
    """One encoder for all tasks of a worker; the library reads its settings when first used."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    return Encoder(path)


def shared_file(df: DataFrame, path: str) -> str:
    """Send a tokenizer's file to the executors; returns its name there."""
    sc, name = df.sparkSession.sparkContext, os.path.basename(path)
    if not any(os.path.basename(f) == name for f in sc.listFiles):
        sc.addFile(path)
    return name


def encoded(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """``docs`` with ``piece_ids`` and ``n_pieces``, in place of any such columns.

    A null text has null ids and no pieces; an empty one has empty ids. The
    model file goes to the executors with the job. ``threads`` encode the new
    words of a batch in each task.
    """
    name = shared_file(docs, model_path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Ids stay in Arrow buffers: as Python numbers they would take ten times the memory.
        encoder = _encoder(SparkFiles.get(name), threads)
        for texts in batches:
            for found in encoder.encode_parts(texts):
                yield pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found))
        # The worker lives on; its next task may need the memory for something else.
        encoder.ids.clear()

    docs = with_small_batches(docs).drop("piece_ids", "n_pieces")
    return docs.withColumn("piece_ids", F.when(F.col("text").isNotNull(), encode("text"))).withColumn("n_pieces", F.coalesce(F.size("piece_ids"), F.lit(0)))


def decoded(pieces: DataFrame, model_path: str) -> DataFrame:
    """``pieces`` with the ``text`` of its ``piece_ids``, in place of any such column; null ids give null."""
    name = shared_file(pieces, model_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(SparkFiles.get(name), 1)
        for batch in batches:
            yield pa.array([None if ids.as_py() is None else encoder.decode(ids.values.to_numpy().tolist()) for ids in batch], pa.string())

    return pieces.withColumn("text", decode("piece_ids"))
