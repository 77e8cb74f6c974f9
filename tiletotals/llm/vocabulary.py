"""Batch tokenization that encodes each distinct word only once."""

import os
import re
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORD_CACHE_SIZE = 400_000

LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))

# Synthetic text used to detect tokenizers whose encoding of a word depends on its context.
PROBE_TEXT = (
    f"It's  a probe,\n\n of 12 Wörds: \t(é)!\r\nend   . a.b {LATIN_LETTERS[:120]} x"
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_token_dtype(vocab_size: int) -> np.dtype:
    """Return uint16 if it can hold every token id in the vocabulary, otherwise uint32."""
    return np.dtype("<u2" if vocab_size <= 2**16 else "<u4")


def find_word_starts(text: bytes) -> np.ndarray:
    """Return byte offsets of whitespace after definite non-whitespace, and of , or . after a-z."""
    data = np.frombuffer(b"\0\0\0" + text, np.uint8)
    curr = data[3:]
    prev = data[2:-1]
    prev3 = data[:-3]
    is_space = (curr == 0x20) | (curr == 0x0A) | (curr == 0x09) | (curr == 0x0D)
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    may_follow_unicode_space = (data[1:-2] == 0xC2) | (
        (prev3 >= 0xE1) & (prev3 <= 0xE3)
    )
    is_punct = (
        ((curr == ord(",")) | (curr == ord(".")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    return np.flatnonzero(
        (is_space & (prev > 0x20) & ~may_follow_unicode_space) | is_punct
    )


class WordCache:
    """Encodes UTF-8 texts to packed token ids, calling `ids_of` only on cache misses.

    The result is exact for tokenizers that pre-tokenize into words before merging, such as
    word-level and byte-level BPE.
    """

    def __init__(self, dtype: np.dtype):
        self.dtype = dtype
        self._known: dict[str, bytes] = {}

    def ids_of(self, word: str) -> list[int]:
        """Return the token ids of one word, including any leading whitespace."""
        raise NotImplementedError

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return each text's token ids, packed as the bytes of a `dtype` array."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_word_starts(data)] = is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, [bounds, data])
        )
        encoded = words.dictionary_encode()
        ids_per_word = self._look_up(encoded.dictionary.to_numpy(zero_copy_only=False))
        _, offsets, ids = (
            pa.array(ids_per_word, pa.large_binary()).take(encoded.indices).buffers()
        )
        byte_offsets = np.frombuffer(offsets, np.int64)[
            np.searchsorted(bounds, text_offsets)
        ].tolist()
        packed = ids.to_pybytes()
        return [
            packed[start:stop] for start, stop in zip(byte_offsets, byte_offsets[1:])
        ]

    def _look_up(self, words: Sequence[str]) -> list[bytes]:
        cache = self._known
        encode_word = self.ids_of
        typecode = self.dtype.char
        results = list(map(cache.get, words))
        for i, ids in enumerate(results):
            if ids is None:
                results[i] = array(typecode, encode_word(words[i])).tobytes()
                # Frequent words appear early, so the hit rate stays high without eviction.
                if len(cache) < WORD_CACHE_SIZE:
                    cache[words[i]] = results[i]
        return results


class Vocabulary(WordCache):
    """Wraps a `tokenizers` JSON definition. Context-dependent tokenizers are rejected."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab_size = self.tokenizer.get_vocab_size()
        super().__init__(get_token_dtype(vocab_size))
        self._tokens = pa.array(
            map(self.tokenizer.id_to_token, range(vocab_size)), pa.string()
        )
        self._merge, self._spelling = (
            self.tokenizer.model.tokenize,
            self._learn_spelling(),
        )
        letters = "".join(map(chr, self._spelling)).strip()
        self._is_plain = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([PROBE_TEXT, *added_tokens])
        expected = self.tokenizer.encode(probe, add_special_tokens=False).ids
        if self.unpack(self.encode([probe.encode()])).to_pylist() != [expected]:
            raise ValueError(
                "this tokenizer does not encode words independently of each other"
            )

    def ids_of(self, word: str) -> list[int]:
        """Encode one word. Plain-letter words call the model directly, several times faster."""
        if self._is_plain(word):
            return [token.id for token in self._merge(word.translate(self._spelling))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def unpack(self, packed: Sequence[bytes]) -> pa.ListArray:
        """Convert packed token ids to lists of integers."""
        offsets = np.cumsum([0, *map(len, packed)]) // self.dtype.itemsize
        ids = np.frombuffer(b"".join(packed), self.dtype)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of in-vocabulary token ids to text, keeping special tokens."""
        if self.tokenizer.decoder is not None:
            seqs = (row.as_py() for row in ids)
            return pa.array(
                self.tokenizer.decode(seq, skip_special_tokens=False) for seq in seqs
            )
        # A tokenizer without a decoder joins its tokens with spaces.
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        tokens = pa.ListArray.from_arrays(offsets, self._tokens.take(ids.flatten()))
        return pc.binary_join(tokens, " ")

    def _learn_spelling(self) -> dict[int, str]:
        """Map a leading space and mid-word letters to their normalized, pre-tokenized forms."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer is not None else text
            if pre_tokenizer is None:
                return [text]
            return [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]

        if pre_tokenize("a") != ["a"] or len(pre_tokenize(" a")) != 1:
            return {}
        splits = {ord(letter): pre_tokenize(f"a{letter}a") for letter in LATIN_LETTERS}
        letter_map = {
            code: parts[0][1:-1] for code, parts in splits.items() if len(parts) == 1
        }
        return {ord(" "): pre_tokenize(" a")[0][:-1]} | letter_map
