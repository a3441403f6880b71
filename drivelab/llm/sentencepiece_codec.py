"""Encoding and decoding with SentencePiece models through the tokenizers library.

The model file is parsed here: its pieces, scores and normaliser settings give
an equal tokenizer of the tokenizers library (unigram scores, or merges in the
order of the scores for BPE models; the space marker; byte fallback).

Pieces that end a word never reach into the next one, so each distinct word
is encoded once, in multithreaded batches, and remembered.  Every distinct word is
also encoded by the sentencepiece library itself: ``parity`` tells whether
both agreed on all words of a text, and where they don't its ids are used.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE = "▁"
_UNKNOWN, _CONTROL, _USER, _BYTE = 2, 3, 4, 6
_MAX_CACHED = 800_000
_TOGETHER = 64  # texts whose new words are encoded in one batch
_THREADS = 4  # parts of a batch that the library may encode in parallel


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a serialised protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, data[at : at + size]
        at += size


class Model:
    """What a SentencePiece model file says about its pieces and its normaliser."""

    def __init__(self, data: bytes):
        parts = list(_fields(data))
        self.pieces: list[tuple[str, float, int]] = []
        for number, value in parts:
            if number == 1:
                piece = dict(_fields(value))
                self.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0],
                                    piece.get(3, 1)))
        trainer = dict(_fields(dict(parts).get(2, b"")))
        norm = dict(_fields(dict(parts).get(3, b"")))
        self.bpe = trainer.get(3, 1) == 2
        if trainer.get(3, 1) not in (1, 2) or trainer.get(24, 0):
            raise ValueError("only unigram and BPE models that mark spaces before words are supported")
        self.byte_fallback = bool(trainer.get(35, 0))
        self.charsmap = norm.get(2, b"")
        self.dummy_prefix = bool(norm.get(3, 1))
        self.squeeze_spaces = bool(norm.get(4, 1))
        self.across_words = any(re.search(f"[^{SPACE}]{SPACE}", p) for p, _, _ in self.pieces)

    def tokenizer(self) -> Tokenizer:
        """The equal tokenizer; it adds no dummy prefix and leaves ``clean`` to the caller."""
        unknown = next(i for i, p in enumerate(self.pieces) if p[2] == _UNKNOWN)
        if self.bpe:
            vocab = {p: i for i, (p, _, _) in enumerate(self.pieces)}
            rank = {p: -s for p, s, kind in self.pieces if kind not in (_UNKNOWN, _CONTROL, _BYTE)}
            merges = [(rank[p], k, (p[:k], p[k:])) for p in rank for k in range(1, len(p)) if p[:k] in rank and p[k:] in rank]
            model = models.BPE(vocab, [m[2] for m in sorted(merges)], unk_token=self.pieces[unknown][0],
                               fuse_unk=True, byte_fallback=self.byte_fallback)
        else:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], unk_id=unknown, byte_fallback=self.byte_fallback)
        out = Tokenizer(model)
        out.normalizer = normalizers.Replace(" ", SPACE)
        if not self.across_words:
            out.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
        out.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()])
        return out

    def cleaner(self) -> normalizers.Normalizer | None:
        """Character rules and space squeezing, if the model has any."""
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze_spaces:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
        return normalizers.Sequence(steps) if steps else None


class Codec:
    """Encoder and decoder of one model file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            data = file.read()
        self.model = Model(data)
        self.tokenizer, self.clean = self.model.tokenizer(), self.model.cleaner()
        self.original = sentencepiece.SentencePieceProcessor(model_proto=data)
        # A word with the spaces before it, unless some piece reaches beyond a word.
        self.words = re.compile(b"(?s).+" if self.model.across_words else b" *[^ ]+| +")
        self.known: dict[bytes, bytes] = {}
        self.differ: set[bytes] = set()
        self.bytes_of = [bytes([int(p[3:5], 16)]) if kind == _BYTE else b"" if kind == _CONTROL
                         else " ⁇ ".encode() if kind == _UNKNOWN else p.replace(SPACE, " ").encode()
                         for p, _, kind in self.model.pieces]

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, bool]]:
        """For each text the ids of all of it, and whether both libraries agree on all of its words."""
        out = []
        for start in range(0, len(texts), _TOGETHER):
            split = [self._split(text) for text in texts[start : start + _TOGETHER]]
            if len(self.known) > _MAX_CACHED:
                self.known.clear()
            self._learn([w for w in set().union(*split) if w not in self.known])
            out += [(np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4"),
                     not self.differ or self.differ.isdisjoint(words)) for words in split]
        return out

    def _split(self, text: str | None) -> list[bytes]:
        text = text or ""
        if self.clean:
            text = self.clean.normalize_str(text)
        if text and self.model.dummy_prefix:
            text = " " + text
        return self.words.findall(text.replace(SPACE, " ").encode("utf-8", "replace"))

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words in a few joined texts, in parallel; words of spaces alone and differing texts go one by one."""
        texts = [w.decode() for w in words]
        joined = [t for t in texts if t[:1] == " " and t.strip(" ")] if self.model.dummy_prefix else []
        alone = [t for t in texts if not (self.model.dummy_prefix and t[:1] == " " and t.strip(" "))]
        parts = [joined[i::_THREADS] for i in range(_THREADS) if joined[i::_THREADS]]
        found = self.tokenizer.encode_batch(["".join(p) for p in parts], add_special_tokens=False)
        for part, encoding in zip(parts, found, strict=True):
            if encoding.ids != self.original.encode("".join(part)[1:]):
                alone += part
                continue
            ids = np.array(encoding.ids, "<u4").tobytes()
            starts = np.cumsum([0, *map(len, part)])
            cuts = (4 * np.searchsorted([a for a, _ in encoding.offsets], starts)).tolist()
            self.known.update((t.encode(), ids[a:b]) for t, a, b in zip(part, cuts, cuts[1:], strict=False))
        for text, encoding in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False), strict=True):
            ids = self._original_ids(text)
            if ids != encoding.ids:
                self.differ.add(text.encode())
            self.known[text.encode()] = np.array(ids, "<u4").tobytes()

    def _original_ids(self, text: str) -> list[int]:
        if self.model.dummy_prefix and text[:1] == " ":
            return self.original.encode(text[1:]) if len(text) > 1 else [self.original.piece_to_id(SPACE)]
        return self.original.encode(text)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; exact for models that don't change characters or spaces."""
        text = b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text[:1] == " " else text


@lru_cache(maxsize=4)
def _codec(path: str) -> Codec:
    return Codec(path)


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_tokens, ids (little-endian 32-bit), parity; a null text counts as empty."""
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_tokens long, ids binary, parity boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_path)
        for batch in batches:
            rows = codec.encode(batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array([len(ids) for ids, _ in rows], pa.int64()),
                                   pa.array([ids.tobytes() for ids, _ in rows], pa.binary()),
                                   pa.array([same for _, same in rows], pa.bool_())],
                                  names=[id_col, "n_tokens", "ids", "parity"])

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def decode(encoded: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its ``ids``; null ids give an empty text."""
    rest = [c for c in encoded.columns if c != text_col]
    schema = ", ".join([*(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in rest), f"`{text_col}` string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_path)
        for batch in batches:
            texts = [codec.decode(np.frombuffer(ids.as_py() or b"", "<u4")) for ids in batch.column("ids")]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*rest, text_col])

    return encoded.select(*(f"`{c}`" for c in rest)).mapInArrow(run, schema)
