"""Vectorised tokenisation and word hashing for text batches, without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from threadtiers.llm.batches import sizes_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"

_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# The Latin-1, general and CJK blocks of punctuation and spaces.
_NON_ASCII_PUNCTUATION = "[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f\uff01-\uff0f]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``j`` begins with word ``offsets[j]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    separators: bytes

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        data, text_starts = concat_utf8(texts)
        is_word_byte = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(data.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = np.ascontiguousarray(boundaries.reshape(-1, 2).T)
        return cls(data, starts, ends, np.searchsorted(starts, text_starts), separators)

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Tokenise texts into lowercase alphanumeric words."""
        return cls.of(normalise_texts(texts), _NOT_ALPHANUMERIC)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        offsets_buffer = pa.py_buffer(
            sizes_to_offsets(self.ends - self.starts).astype(np.int32)
        )
        data_buffer = pa.py_buffer(self.data.translate(None, self.separators))
        return pa.StringArray.from_buffers(
            len(self.starts), offsets_buffer, data_buffer
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Words of up to 16 bytes are read as two integers."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        masks = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        prefixes = uint64_view[self.starts] & masks
        suffixes = uint64_view[np.maximum(self.starts, self.ends - 8)] & masks
        long_words = np.flatnonzero(lengths > 16)
        prefixes[long_words] = hash_spans(
            self.data, self.starts[long_words], self.ends[long_words]
        )
        return mix_bits(mix_bits(prefixes) + suffixes + lengths.astype(np.uint64))


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII punctuation with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " ")


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate non-null texts, each followed by a space; return the UTF-8 bytes and offsets."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    return padded.buffers()[2].to_pybytes()[: offsets[-1]], offsets


def hash_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the XXH64 hash of each byte span."""
    digest = xxhash.xxh64_intdigest
    spans = zip(starts.tolist(), ends.tolist())
    return np.array([digest(data[start:end], seed) for start, end in spans], np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = (values ^ (values >> 32)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> 29)
