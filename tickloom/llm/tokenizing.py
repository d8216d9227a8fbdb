"""Token ids from a ready-made tokenizer file."""

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    iter_slices,
)
from tickloom.llm.words import WordCache, text_slices

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_TEXT_BYTES = 2 << 20
_WORDS_PER_CALL = 64


def tokenizer_file(name: str) -> str:
    """The path of a file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the path of {name}, or set TOKENIZER_DIR to its folder."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """A tokenizer of the ``tokenizers`` library that adds no special tokens, and neither pads nor truncates.

    A plain byte-level tokenizer never looks past the end of a word. It is therefore run ``by_word``: texts are cut at
    word ends, and only the words not seen before are encoded. The ids are those of the whole texts.
    """

    def __init__(self, definition: str):
        # An encoder lives in a task, which has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self._token_bytes = _token_bytes(json.loads(definition))
        self.by_word = self._token_bytes is not None
        self._word_ids = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each whole text; none for null."""
        if not self.by_word:
            yield from (self._ids_of(text.as_py() or "").tobytes() for text in texts)
            return
        for part in text_slices(texts, _TEXT_BYTES):
            data, text_bounds = get_bytes_and_offsets(texts[part])
            is_cut = _find_word_boundaries(data)
            is_cut[text_bounds] = True
            cuts = np.flatnonzero(is_cut)
            words = binary_array(data, cuts).dictionary_encode()
            ids, word_bounds = get_bytes_and_offsets(
                self._word_ids(words.dictionary).take(words.indices)
            )
            for text in iter_slices(word_bounds[np.searchsorted(cuts, text_bounds)]):
                yield ids[text].tobytes()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """A call costs more than a word, so words that join at a word end go in together and are told apart by size."""
        data, bounds = get_bytes_and_offsets(words)
        is_break = ~_find_word_boundaries(data)[bounds]
        is_break[::_WORDS_PER_CALL] = is_break[-1] = True
        calls = [
            self._ids_of(data[run].tobytes().decode())
            for run in iter_slices(bounds[is_break])
        ]
        ids = np.concatenate([np.empty(0, ID_TYPE), *calls])
        return binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
            * ID_TYPE.itemsize,
        )

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )


def _token_bytes(definition: dict) -> np.ndarray | None:
    """How many bytes of text each id stands for, or ``None`` unless this is a plain byte-level tokenizer."""
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added = definition.get("added_tokens", [])
    is_plain = (
        definition.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(re.search(r"[\s.,]", token["content"]) for token in added)
        and not any(
            token[option]
            for token in added
            for option in ("lstrip", "rstrip", "single_word")
        )
    )
    if not is_plain:
        return None
    sizes = {number: len(token) for token, number in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Marks places where the byte-level split pattern is sure to break. Missing some only makes the words longer.

    They are before a space or line feed that follows visible ASCII or a character from U+00C0 to U+07FF, and before a
    comma or full stop that follows a letter from a to z.
    """
    after_visible, after_letter = np.zeros((2, len(data) + 1), bool)
    after_visible[1:] = (data > 0x20) & (data < 0x7F)
    after_visible[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    after_visible[:-1] &= (data == ord(" ")) | (data == ord("\n"))
    after_letter[1:] = (data >= ord("a")) & (data <= ord("z"))
    after_letter[:-1] &= (data == ord(",")) | (data == ord("."))
    return after_visible | after_letter
