"""A byte-level BPE vocabulary: where texts can be split, and what words and ids stand for."""

import json
import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fadeline.llm.batches import as_bytes, get_lengths, offsets

MAX_FILE_BYTES = 64 << 20

_ASCII_SPACE = string.whitespace.encode()
_ASCII_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_ASCII_PUNCTUATION = string.punctuation.encode()
_NON_ASCII_SPACES = [chr(code) for code in range(0x80, 0x3001) if chr(code).isspace()]

# Vocabulary files write these bytes as themselves, and the others as U+0100 and onwards.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_FROM_PRINTABLE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE), 0x100)
)


class Vocabulary:
    """A tokenizer file of the `tokenizers` library, small enough to broadcast."""

    def __init__(self, path: str | Path):
        """Read the file. Options under which words are not independent are refused."""
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        splitter = config["pre_tokenizer"] or {}
        added = config["added_tokens"]
        if (
            (model["type"], splitter.get("type")) != ("BPE", "ByteLevel")
            or splitter.get("add_prefix_space")
            or not splitter.get("use_regex", True)
            or config["normalizer"]
            or model.get("dropout")
            or any(
                token[flag]
                for token in added
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._source = json.dumps(config | {"truncation": None, "padding": None})

        special = {token["id"]: token["content"].encode() for token in added}
        pieces = {
            number: piece.translate(_FROM_PRINTABLE).encode("latin-1", "replace")
            for piece, number in model["vocab"].items()
        } | special
        self.pieces = pa.record_batch(
            {
                "id": pa.array(pieces, pa.int32()),
                "piece": pa.array(pieces.values(), pa.binary()),
            }
        )

        self._parts_words = np.zeros((256, 256), bool)
        self._parts_words[:, list(_ASCII_SPACE)] = True
        self._parts_words[list(_ASCII_SPACE)] = False
        self._parts_words[
            np.ix_(list(_ASCII_ALPHANUMERIC), list(_ASCII_PUNCTUATION))
        ] = True
        for token in special.values():
            self._parts_words[list(token[:-1]), list(token[1:])] = False
        self._ends_wide_space = np.zeros((256, 256), bool)
        for space in _NON_ASCII_SPACES:
            self._ends_wide_space[tuple(space.encode()[-2:])] = True

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Cut texts into words that encode the same alone as in their text; null has none.

        The split pattern of byte-level BPE always cuts where white space begins and where
        punctuation follows a letter or digit, and never looks back across such a cut.
        """
        data = np.frombuffer(b"".join(as_bytes(texts)), np.uint8)
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_cut = np.zeros(len(data) + 1, bool)
        edges = offsets(get_lengths(texts))
        is_cut[1:-1] = self._parts_words.ravel()[pairs]
        is_cut[2:-1] &= ~self._ends_wide_space.ravel()[pairs[:-1]]
        is_cut[edges] = True
        cuts = np.flatnonzero(is_cut).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(np.searchsorted(cuts, edges), words)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word."""
        decoded = [word.decode(errors="replace") for word in as_bytes(words)]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Hash-join ids with `pieces`, and concatenate each list's pieces in their order."""
        matches = pc.index_in(ids.flatten(), value_set=self.pieces["id"])
        found = self.pieces["piece"].take(matches).fill_null(b"")
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets(get_lengths(ids)), found), b""
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, so the library must not start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._source)
