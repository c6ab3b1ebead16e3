"""Encoding of a spectrum as a standard FITS file with a binary table."""

import string
from collections.abc import Mapping
from urllib.parse import quote

import numpy as np

from starstreak.sources.fits_decoding import BLOCK_BYTES, CARD_BYTES

# Name, FITS format, NumPy dtype and unit of each table column.
_COLUMNS = (
    ("d", "J", ">i4", "pixel"),
    ("lambda_nm", "D", ">f8", "nm"),
    ("flux", "D", ">f8", "adu/s"),
    ("flux_err", "D", ">f8", "adu/s"),
)
SAMPLE_TYPE = np.dtype([(name, numpy_type) for name, _, numpy_type, _ in _COLUMNS])

_SAFE_CHARACTERS = " " + "".join(sorted(set(string.punctuation) - set("%&'")))
_TEXT_PER_CARD = 67


def _encode_text_cards(keyword: str, text: str) -> list[str]:
    """Percent-encode a string as ASCII header cards, using CONTINUE cards for long values."""
    encoded = quote(text, safe=_SAFE_CHARACTERS)
    if encoded.endswith(" "):
        encoded = encoded[:-1] + "%20"
    chunks = [
        encoded[i : i + _TEXT_PER_CARD] for i in range(0, len(encoded), _TEXT_PER_CARD)
    ]
    values = [f"'{chunk}&'" for chunk in chunks[:-1]] + [
        f"'{chunks[-1]:8}'" if chunks else "''"
    ]
    return [f"{keyword:8}= {values[0]}"] + [
        f"CONTINUE  {value}" for value in values[1:]
    ]


def _encode_cards(values: Mapping[str, object]) -> str:
    cards = []
    for keyword, value in values.items():
        if isinstance(value, str):
            cards += _encode_text_cards(keyword, value)
        elif value is not None:
            cards.append(
                f"{keyword:8}= {'T' if value is True else repr(value).upper():>20}"
            )
    return "".join(card.ljust(CARD_BYTES) for card in cards)


def _pad_to_block(data: bytes, fill: bytes) -> bytes:
    return data + fill * (-len(data) % BLOCK_BYTES)


def _encode_header(cards: str) -> bytes:
    return _pad_to_block(f"{cards}END".encode("ascii"), b" ")


_PRIMARY_HEADER = _encode_header(
    _encode_cards({"SIMPLE": True, "BITPIX": 8, "NAXIS": 0, "EXTEND": True})
)
_COLUMN_CARDS = "".join(
    _encode_cards(
        {f"TTYPE{index}": name, f"TFORM{index}": fits_format, f"TUNIT{index}": unit}
    )
    for index, (name, fits_format, _, unit) in enumerate(_COLUMNS, start=1)
)


def encode_spectrum(
    samples: np.ndarray, metadata: Mapping[str, str | float | None]
) -> bytes:
    """Encode `SAMPLE_TYPE` samples as FITS, with non-None `metadata` values in the table header."""
    layout = {
        "XTENSION": "BINTABLE",
        "BITPIX": 8,
        "NAXIS": 2,
        "NAXIS1": SAMPLE_TYPE.itemsize,
        "NAXIS2": len(samples),
        "PCOUNT": 0,
        "GCOUNT": 1,
        "TFIELDS": len(_COLUMNS),
    }
    table_header = _encode_header(
        _encode_cards(layout) + _COLUMN_CARDS + _encode_cards(metadata)
    )
    return _PRIMARY_HEADER + table_header + _pad_to_block(samples.tobytes(), b"\0")
