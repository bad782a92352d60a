"""Reference implementation that splits CSV text into records character by character."""

from __future__ import annotations


def split_records(content: str) -> list[str]:
    """Return the raw text of every record, including the header."""
    content = content.removeprefix(chr(0xFEFF))
    records = []
    start = 0
    while start < len(content):
        end = start
        while end < len(content) and content[end] != "\n":
            is_opening_quote = content[end] == '"' and (
                end == start or content[end - 1] == ","
            )
            end = _find_quoted_field_end(content, end) if is_opening_quote else end + 1
        records.append(
            content[start:end].removesuffix("\r")
            if end < len(content)
            else content[start:]
        )
        start = end + 1
    return records


def _find_quoted_field_end(content: str, field_start: int) -> int:
    """Return the end offset of a quoted field, or of its first line if the quote is unclosed."""
    quote_pos = content.find('"', field_start + 1)
    while quote_pos >= 0 and content.startswith('""', quote_pos):
        quote_pos = content.find('"', quote_pos + 2)
    if quote_pos >= 0 and (
        quote_pos + 1 == len(content)
        or content.startswith((",", "\n", "\r\n"), quote_pos + 1)
    ):
        return quote_pos + 1
    line_end = content.find("\n", field_start)
    return len(content) if line_end < 0 else line_end
