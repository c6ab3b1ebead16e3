"""The part of the FITS format that tasks need in order to turn files into rows.

A file is a run of header/data units (HDUs) in blocks of 2,880 bytes. A header is a list of
80-character cards, and data are big-endian. See Pence et al. 2010, A&A 524, A42.
"""

import functools
import math
import re
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 2880
CARD_BYTES = 80

# NumPy types of image pixels by BITPIX, and of numeric table fields by TFORM letter.
_PIXEL_TYPES = {8: "u1", 16: ">i2", 32: ">i4", 64: ">i8", -32: ">f4", -64: ">f8"}
_FIELD_TYPES = {"B": "u1", "I": ">i2", "J": ">i4", "K": ">i8", "E": ">f4", "D": ">f8"}
_FIELD_BITS = dict(
    L=8, X=1, B=8, I=16, J=32, K=64, A=8, E=32, D=64, C=64, M=128, P=64, Q=128
)

_COMMENTARY_KEYWORDS = ("COMMENT", "HISTORY", "")
_CARD_PATTERN = re.compile("(.{8})= (.{70})|.{80}", re.DOTALL)
_HEADER_PATTERN = re.compile(b"((?:(?!END {5}).{80})*+)END {5}.{72}", re.DOTALL)
_STRING_PATTERN = re.compile(r" *'((?:[^']|'')*+)'")
_NUMBER_PATTERN = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[DEde][+-]?[0-9]+)?")
_FIELD_FORMAT_PATTERN = re.compile(r" *([0-9]*)([LXBIJKAEDCMPQ])")


class FitsError(ValueError):
    """A file that can't be used. `verdict` names the kind of fault."""

    def __init__(self, verdict: str, detail: str):
        super().__init__(f"{verdict}: {detail}")
        self.verdict = verdict


@functools.lru_cache(maxsize=4096)
def parse_value(field: str) -> tuple[str, str | None, float | None]:
    """Kind, text and number of the value that follows a card's '= '. Most recur in every file."""
    if quoted := _STRING_PATTERN.match(field):
        return "string", quoted[1].replace("''", "'").rstrip(" "), None
    text = field.partition("/")[0].strip(" ")
    if _NUMBER_PATTERN.fullmatch(text):
        return "number", text, float(text.upper().replace("D", "E"))
    if not text:
        return "undefined", None, None
    return ("logical" if text in ("T", "F") else "other"), text, None


class Header(dict):
    """Value fields by keyword. The typed getters give None for a value of another kind."""

    def text(self, keyword: str) -> str | None:
        kind, text, _ = parse_value(self.get(keyword, ""))
        return text if kind == "string" else None

    def number(self, keyword: str, default: float | None = None) -> float | None:
        _, _, number = parse_value(self.get(keyword, ""))
        return number if number is not None and math.isfinite(number) else default

    def integer(self, keyword: str, default: int | None = None) -> int | None:
        kind, text, _ = parse_value(self.get(keyword, ""))
        return (
            int(text) if kind == "number" and text.lstrip("+-").isdigit() else default
        )

    def int32(self, keyword: str) -> int | None:
        value = self.integer(keyword)
        return value if value is not None and -(2**31) <= value < 2**31 else None


def parse_value_cards(cards: str) -> list[tuple[int, str, str]]:
    """Position, keyword and value field of the cards that hold a value."""
    return [
        (position, keyword, field)
        for position, (name, field) in enumerate(_CARD_PATTERN.findall(cards))
        if (keyword := name.rstrip(" ")) not in _COMMENTARY_KEYWORDS
    ]


@dataclass
class HDU:
    """One HDU. Its data stay in the file until pixels or a table are asked for."""

    content: bytes
    index: int
    cards: str
    header: Header
    primary: Header
    axes: list[int]
    data_start: int

    @property
    def kind(self) -> str | None:
        return self.header.text("XTENSION") if self.index else "PRIMARY"

    @property
    def inherited(self) -> Header:
        """The header, completed by the primary header's cards for the keywords that it lacks."""
        return Header(self.primary | self.header) if self.index else self.header

    @property
    def is_image(self) -> bool:
        may_be_image = self.index == 0 or self.kind == "IMAGE"
        return may_be_image and len(self.axes) == 2 and min(self.axes) > 0

    def long_text(self, keyword: str) -> str | None:
        """A string value together with the CONTINUE cards that carry it on."""
        text = self.header.text(keyword)
        if text and text.endswith("&"):
            first = next(
                at for at, name, _ in parse_value_cards(self.cards) if name == keyword
            )
            at = (first + 1) * CARD_BYTES
            while text.endswith("&") and self.cards.startswith("CONTINUE", at):
                text = text[:-1] + (
                    parse_value(self.cards[at + 10 : at + CARD_BYTES])[1] or ""
                )
                at += CARD_BYTES
        return text

    def pixels(
        self, rows: slice = slice(None), columns: slice = slice(None)
    ) -> np.ndarray:
        """ADU indexed by [y, x], NaN where undefined. Only the given rows are read."""
        width, height = self.axes
        first, stop, _ = rows.indices(height)
        dtype = np.dtype(_PIXEL_TYPES[self.header.integer("BITPIX")])
        start = self.data_start
        row_bytes = width * dtype.itemsize
        data = self.content[start + first * row_bytes : start + stop * row_bytes]
        stored = np.frombuffer(data, dtype).reshape(-1, width)[:, columns]
        return self._physical(stored, "BZERO", "BSCALE", "BLANK")

    def table_column(self, name: str) -> tuple[np.ndarray, str | None]:
        """Values (NaN where undefined) and unit of a binary table's scalar numeric column."""
        row_bytes, n_rows = self.axes
        offset = 0
        for field in range(1, self.header.integer("TFIELDS", 0) + 1):
            form = _FIELD_FORMAT_PATTERN.match(self.header.text(f"TFORM{field}") or "")
            if not form:
                break
            repeat, letter = int(form[1] or 1), form[2]
            end = offset + math.ceil(repeat * _FIELD_BITS[letter] / 8)
            if (self.header.text(f"TTYPE{field}") or "").upper() == name.upper():
                if repeat != 1 or letter not in _FIELD_TYPES or end > row_bytes:
                    break
                data = self.content[
                    self.data_start : self.data_start + n_rows * row_bytes
                ]
                cells = np.frombuffer(data, "u1").reshape(n_rows, row_bytes)[
                    :, offset:end
                ]
                stored = np.frombuffer(cells.tobytes(), _FIELD_TYPES[letter])
                values = self._physical(
                    stored, f"TZERO{field}", f"TSCAL{field}", f"TNULL{field}"
                )
                return values, self.header.text(f"TUNIT{field}")
            offset = end
        raise FitsError("no_column", f"the table has no scalar numeric column {name}")

    def _physical(
        self, stored: np.ndarray, zero: str, scale: str, blank: str
    ) -> np.ndarray:
        offset = self.header.number(zero, 0.0)
        factor = self.header.number(scale, 1.0)
        if stored.dtype == ">i8" and (offset, factor) == (2**63, 1):
            # Unsigned 64-bit values would lose their low bits if the offset were added as a float.
            values = (stored.view(">u8") ^ np.uint64(2**63)).astype(np.float64)
        else:
            values = offset + factor * stored.astype(np.float64)
        if stored.dtype.kind == "f":
            values[np.isinf(values)] = np.nan
        elif (marker := self.header.integer(blank)) is not None:
            values[stored == marker] = np.nan
        return values


def _read_cards(content: bytes, start: int) -> tuple[str, int]:
    """The cards before END of the header at `start`, and the offset at which its data begin.

    Each read is four times as long as the last, so a file without END costs only a few requests.
    """
    chunks, position, size = [], start, BLOCK_BYTES
    while position < len(content):
        chunk = content[position : position + size]
        if last := _HEADER_PATTERN.match(chunk):
            cards = b"".join([*chunks, last[1]])
            return (
                cards.decode("latin-1"),
                start + (len(cards) // BLOCK_BYTES + 1) * BLOCK_BYTES,
            )
        chunks.append(chunk)
        position, size = position + size, 4 * size
    raise FitsError("bad_header", f"the header at byte {start} has no END card")


def _parse_data_layout(header: Header, is_extension: bool) -> tuple[list[int], int]:
    """The axis lengths and the number of data bytes that a header declares."""
    bitpix = header.integer("BITPIX")
    n_axes = header.integer("NAXIS", -1)
    if bitpix not in _PIXEL_TYPES:
        raise FitsError("bad_header", f"illegal BITPIX {bitpix}")
    if not 0 <= n_axes <= 999:
        raise FitsError("bad_header", "NAXIS is absent or illegal")
    axes = [header.integer(f"NAXIS{axis}", -1) for axis in range(1, n_axes + 1)]
    if min(axes, default=0) < 0:
        raise FitsError("bad_header", "an axis length is absent or illegal")
    n_values = math.prod(axes) if axes else 0
    if is_extension:
        heap = max(header.integer("PCOUNT", 0), 0)
        groups = max(header.integer("GCOUNT", 1), 1)
        n_values = groups * (heap + n_values)
    return axes, n_values * abs(bitpix) // 8


def _has_extension_at(content: bytes, start: int) -> bool:
    """Whether an extension starts here, even one cut short. Other trailing bytes are allowed."""
    opening = content[start : start + 8]
    return bool(opening) and b"XTENSION".startswith(opening)


def read_hdus(content: bytes) -> list[HDU]:
    """All HDUs of a file, raising `FitsError` at the first fault.

    `content` needs only a length and slicing, so a `FileBytes` serves as well as `bytes`.
    """
    if content[:8].rstrip(b" ") != b"SIMPLE":
        raise FitsError("not_fits", "the file doesn't start with SIMPLE")
    units, start = [], 0
    while not units or _has_extension_at(content, start):
        cards, data_start = _read_cards(content, start)
        header = Header(
            (keyword, field) for _, keyword, field in reversed(parse_value_cards(cards))
        )
        axes, n_bytes = _parse_data_layout(header, is_extension=bool(units))
        if n_bytes and data_start + n_bytes > len(content):
            raise FitsError(
                "truncated", f"HDU {len(units)} lacks some of its {n_bytes} data bytes"
            )
        primary = units[0].header if units else header
        units.append(HDU(content, len(units), cards, header, primary, axes, data_start))
        start = data_start + n_bytes + -n_bytes % BLOCK_BYTES
    return units


def get_first_image(units: list[HDU]) -> HDU:
    """The file's frame: its first two-dimensional image."""
    for unit in units:
        if unit.is_image:
            return unit
    raise FitsError("no_image", "no HDU holds a two-dimensional image")


def get_first_table(units: list[HDU]) -> HDU:
    """The file's first binary table."""
    for unit in units:
        if unit.kind == "BINTABLE" and len(unit.axes) == 2:
            return unit
    raise FitsError("no_table", "no HDU holds a binary table")
