"""SQL expressions that decode raw lines and split them into fields. The files use no quoting or escaping."""

from __future__ import annotations

# A line feed can only be a line's last byte, so trimming both characters removes it and any leading or trailing CRs.
LINE_END = r"'\r\n'"
TAB = r"'\t'"


def strip_line_ending(line_bytes: str) -> str:
    """Return the raw bytes without the line ending. The Latin-1 fallback maps bytes to characters one to one."""
    latin1_fallback = (
        f"encode(btrim(decode({line_bytes}, 'ISO-8859-1'), {LINE_END}), 'ISO-8859-1')"
    )
    return f"coalesce(binary({line_text(line_bytes)}), {latin1_fallback})"


def line_text(line_bytes: str) -> str:
    """Return the decoded line without its line ending, or null if it is not valid UTF-8."""
    return f"btrim(try_validate_utf8(string({line_bytes})), {LINE_END})"


def split_fields(text: str) -> str:
    return f"split({text}, {TAB}, -1)"


def count_fields(text: str) -> str:
    return f"(octet_length({text}) - octet_length(replace({text}, {TAB}, '')) + 1)"


def join_fields(fields: str) -> str:
    """Join fields into a tab-separated line, writing nulls as empty fields."""
    return f"array_join({fields}, {TAB}, '')"
