"""Read cell text from an ``.xlsx`` file using only the standard library."""

import datetime as dt
import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

MAGIC_BYTES = b"PK"
# Exceptions that reading a corrupt or non-XLSX archive can raise.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    EOFError,
    RuntimeError,
    OSError,
)

# IDs of the built-in date and time number formats (ECMA-376).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CONTROL = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def _text(item: ElementTree.Element) -> str:
    runs = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    return _ESCAPED_CONTROL.sub(
        lambda match: chr(int(match[1], 16)), "".join(run.text or "" for run in runs)
    )


def parse_column_number(address: str) -> int:
    """Return the 1-based column number of an address such as ``B3`` or ``AZ``."""
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


class Workbook:
    """Reader for a single workbook. ``sheet_names`` lists the sheets in tab order."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_xml = self._xml("xl/workbook.xml")
        parts_by_id, parts_by_type = {}, {}
        for rel in self._xml("xl/_rels/workbook.xml.rels"):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts_by_id[rel.attrib["Id"]] = parts_by_type[
                posixpath.basename(rel.attrib["Type"])
            ] = part

        sheets = [
            {name.rpartition("}")[2]: value for name, value in sheet.items()}
            for sheet in workbook_xml.iterfind("{*}sheets/{*}sheet")
        ]
        self.sheet_names = [sheet["name"] for sheet in sheets]
        self._sheet_parts = [parts_by_id[sheet["id"]] for sheet in sheets]
        shared_strings = (
            self._xml(parts_by_type["sharedStrings"])
            if "sharedStrings" in parts_by_type
            else []
        )
        self._strings = [_text(item) for item in shared_strings]
        self._date_styles = (
            self._read_date_styles(parts_by_type["styles"])
            if "styles" in parts_by_type
            else set()
        )
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true")
            for item in workbook_xml.iterfind("{*}workbookPr")
        )
        self._epoch = (
            dt.datetime(1904, 1, 1) if uses_1904_epoch else dt.datetime(1899, 12, 30)
        )

    def rows(self, sheet_no: int) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield ``(row_no, {column_no: text})`` for each non-empty row. Sheet, row and column numbers are 1-based."""
        row_no = 0
        with self._archive.open(self._sheet_parts[sheet_no - 1]) as sheet_file:
            for _, element in ElementTree.iterparse(sheet_file):
                if element.tag.rpartition("}")[2] != "row":
                    continue
                row_no, column_no, cells = int(element.get("r", row_no + 1)), 0, {}
                for cell in element.iterfind("{*}c"):
                    column_no = parse_column_number(cell.get("r", "")) or column_no + 1
                    if not (0 < row_no < 2**31 and 0 < column_no < 2**31):
                        raise ValueError(f"no such cell: {cell.get('r')}")
                    if text := self._cell_text(cell):
                        cells[column_no] = text
                element.clear()
                if cells:
                    yield row_no, cells

    def _xml(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _read_date_styles(self, part: str) -> set[int]:
        styles = self._xml(part)
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            format_code = _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"])
            is_date_format[int(custom_format.attrib["numFmtId"])] = (
                re.search("(?i)[dmyhs]", format_code) is not None
            )
        format_ids = [
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        ]
        return {
            index
            for index, format_id in enumerate(format_ids)
            if is_date_format.get(format_id)
        }

    def _cell_text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(_text(item) for item in cell.iterfind("{*}is"))
        value = cell.findtext("{*}v")
        if value and cell_type == "s":
            return self._strings[int(value)]
        if value and cell_type == "n" and int(cell.get("s", 0)) in self._date_styles:
            try:
                return str(
                    self._epoch
                    + dt.timedelta(seconds=math.floor(float(value) * 86400 + 0.5))
                )
            except OverflowError:
                return value
        return value
