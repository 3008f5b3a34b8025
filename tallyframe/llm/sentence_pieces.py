"""SentencePiece encoding and decoding by a table of each prefix's last token."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable

import ahocorasick
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tallyframe.llm.common import map_texts, read_corpus

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
CACHE = 300_000  # chunks, and pairs of tokens, that a Python worker remembers
# Ways to cut a text where no piece can reach across, from fine to coarse.
CUTS = [rf"{SPACE}*[^\W_²]+|{SPACE}*(?:[^\w{SPACE}]|[_²])+|{SPACE}+", rf"{SPACE}*[^{SPACE}]+|{SPACE}+", r"(?s:.+)"]


class PieceCodec:
    """Encodes and decodes like a merge-type SentencePiece model with byte fallback.

    Merging always joins the adjacent pair whose union has the best score, the
    leftmost first. A run of tokens is what merging makes of its text exactly
    if that holds for each two neighbours. So every prefix of a text has one
    last token: the piece ending there that is compatible with the last token of
    the prefix before it. One pass fills the table; ids are then read backwards.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = model.eos_id()
        self.spelled = [p.encode("utf-8") for p in self.pieces]  # what each id adds to a decoded text
        self.spelled[self.end] = b""
        for b, i in enumerate(self.bytes):
            self.spelled[i] = bytes([b])
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        self.cut = re.compile(next(c for c in CUTS if all(re.fullmatch(c, p) for p in self.ids)))
        self._matches, self._pairs, self._chunks = None, {}, {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_matches": None, "_pairs": {}, "_chunks": {}}

    def merged(self, text: str) -> list[str]:
        """The pieces that merging makes of a short text."""
        parts = list(text)
        while True:
            best = max(((self.scores[u], -i) for i in range(len(parts) - 1)
                        if (u := parts[i] + parts[i + 1]) in self.scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` apart and whole; remembered for later."""
        if len(self._pairs) >= CACHE:
            self._pairs.clear()
        found = self._pairs[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return found

    def _tokens(self, chunk: str) -> list[str]:
        """The pieces of ``chunk``; a character without a piece stands for itself."""
        if self._matches is None:
            self._matches = ahocorasick.Automaton()
            for piece in self.ids:
                self._matches.add_word(piece, piece)
            self._matches.make_automaton()
        last, pairs = [""] * (len(chunk) + 1), self._pairs
        for end, piece in self._matches.iter(chunk):
            if not last[end + 1]:
                before = last[end + 1 - len(piece)]  # '' at the start and after a character without a piece
                fits = pairs.get((before, piece))
                if fits or fits is None and self._compatible(before, piece):
                    last[end + 1] = piece
        tokens, at = [], len(chunk)
        while at:
            tokens.append(last[at] or chunk[at - 1])
            at -= len(tokens[-1])
        return tokens[::-1]

    def _chunk_ids(self, chunk: str) -> list[int]:
        ids: list[int] = []
        for token in self._tokens(chunk):
            ids += [self.ids[token]] if token in self.ids else [self.bytes[b] for b in token.encode("utf-8")]
        return ids

    def _text_of(self, ids: list[int]) -> str:
        """Text of ids, with SPACE for spaces; runs of byte ids are read as UTF-8."""
        data = b"".join([self.spelled[i] for i in ids])
        return data.decode("utf-8", "replace")

    def encode(self, text: str) -> list[int]:
        """All ids of a text, the end id last."""
        return [i for chunk in self.chunks(text) for i in self._chunk_ids(chunk)] + [self.end]

    def decode(self, ids: list[int]) -> str:
        return self._text_of(ids).replace(SPACE, " ").removeprefix(" ")

    def chunks(self, text: str) -> list[str]:
        return self.cut.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def round_trip(self, text: str) -> tuple[str, str]:
        """The ids of a text as decimal numbers, and the text decoded from them.

        Frequent chunks are encoded and decoded once and then remembered.
        """
        known, ids, back = self._chunks, [], []
        for chunk in self.chunks(text):
            found = known.get(chunk)
            if found is None:
                if len(known) >= CACHE:
                    known.clear()
                own = self._chunk_ids(chunk)
                found = known[chunk] = " ".join(map(str, own)), self._text_of(own)
            ids.append(found[0])
            back.append(found[1])
        ids.append(str(self.end))
        return " ".join(ids), "".join(back).replace(SPACE, " ").removeprefix(" ")


def shared_codec(spark: SparkSession, model_file: str) -> Callable[[], PieceCodec]:
    """A function that gives each Python worker one codec, with what it remembers, for all its tasks.

    The model is read here, so executors need not see its file.
    """
    shared = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(PieceCodec(model_file))})

    def codec() -> PieceCodec:
        if "codec" not in shared.value:
            shared.value["codec"] = cloudpickle.loads(shared.value["pickled"])
        return shared.value["codec"]

    return codec


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Replace ``text`` by ``ids``, the array of its token ids with the end id last.

    Null texts count as empty and give the end id alone. All other columns stay.
    """
    codec = shared_codec(docs.sparkSession, model_file)

    def encode(texts: list[str]) -> list[list]:
        return [[[int(i) for i in codec().round_trip(t)[0].split()] for t in texts]]

    return map_texts(docs, encode, "ids array<int>")


def round_trip_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Replace ``text`` by n_tokens, ids_sha256 and decoded_sha256 of its round trip."""
    codec = shared_codec(docs.sparkSession, model_file)

    def digest(texts: list[str]) -> list[list]:
        found = [codec().round_trip(t) for t in texts]
        return [[ids.count(" ") + 1 for ids, _ in found],
                [hashlib.sha256(ids.encode()).hexdigest() for ids, _ in found],
                [hashlib.sha256(back.encode()).hexdigest() for _, back in found]]

    return map_texts(docs, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded text."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    return round_trip_digests(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"), model_file)
