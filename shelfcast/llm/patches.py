"""Delta compression of near-duplicates. A *patch* is a Zstandard frame that uses a base text as its dictionary.

Patches are always lossless. Similarity to the base text only affects their size.
"""

from collections.abc import Mapping

import pyarrow as pa
from zstandard import (
    DICT_TYPE_RAWCONTENT,
    ZstdCompressionDict,
    ZstdCompressor,
    ZstdDecompressor,
)

from shelfcast.llm.arrays import to_bytes


def make_patches(texts: pa.Array, base_text: bytes) -> pa.Array:
    """Encode each text as a patch against ``base_text``."""
    compressor = ZstdCompressor(dict_data=_dictionary(base_text))
    return pa.array(map(compressor.compress, to_bytes(texts)), pa.binary())


def apply_patches(
    payloads: pa.Array, base_ids: pa.Array, base_texts: Mapping[int, bytes]
) -> pa.Array:
    """Decode each payload as a patch against its base text. Payloads with a null base id are returned unchanged."""
    if not base_texts:
        return payloads
    decoders = {
        key: ZstdDecompressor(dict_data=_dictionary(text))
        for key, text in base_texts.items()
    }
    pairs = zip(base_ids.to_pylist(), to_bytes(payloads), strict=True)
    return pa.array(
        [
            data if key is None else decoders[key].decompress(data)
            for key, data in pairs
        ],
        pa.binary(),
    )


def _dictionary(base_text: bytes) -> ZstdCompressionDict:
    return ZstdCompressionDict(base_text, dict_type=DICT_TYPE_RAWCONTENT)
