"""Vectorised parser that splits a few MB of quoted multi-line CSV into records and fields.

Commas separate fields, and LF or CRLF ends a record. A field that starts with a double quote may
contain commas, line breaks and doubled quotes; an unclosed quote extends to the end of the file.
Text after the closing quote is preserved. Backslashes are literal, whitespace is not trimmed, empty
fields are null and empty lines are skipped.
"""

import numpy as np
import pyarrow as pa

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'

# Sentinel appended to each file to close any open quote and terminate the last record. This lets
# many small files be concatenated and parsed as one buffer.
FILE_END = '-"\n'
_NO_FILE_ENDS = np.zeros(0, np.int64)


class CsvText:
    """A CSV buffer that starts at a line boundary, possibly ``inside`` a quoted field.

    Only an odd-length run of quotes changes the quote state. At the start of a field it toggles the
    state, and elsewhere it resets it to unquoted, so a cumulative sum gives the state at each run.
    """

    def __init__(self, content: bytes | pa.Buffer, inside: bool = False) -> None:
        padded = np.concatenate([np.uint8([_LF]), np.frombuffer(content, np.uint8)])
        self._data, self._previous = padded[1:], padded
        quote_offsets = np.flatnonzero(self._data == _QUOTE)
        run_starts = np.flatnonzero(self._previous[quote_offsets] != _QUOTE)
        self._runs = quote_offsets[run_starts]
        lengths = np.diff(run_starts, append=len(quote_offsets))

        prev_bytes = self._previous[self._runs]
        is_odd = lengths % 2 == 1
        starts_field = (prev_bytes == _COMMA) | (prev_bytes == _LF)
        toggle_counts = inside + np.cumsum(is_odd & starts_field)
        toggle_counts -= np.maximum.accumulate(
            np.where(is_odd & ~starts_field, toggle_counts, 0)
        )
        self._inside = np.concatenate([[inside], toggle_counts % 2 == 1])

        num_literal = np.where(starts_field, (lengths - 1) // 2, lengths)
        num_literal = np.where(self._inside[:-1], lengths // 2, num_literal)
        self._markup = quote_offsets[
            quote_offsets >= np.repeat(self._runs + num_literal, lengths)
        ]

    @property
    def ends_inside(self) -> bool:
        """Whether a quoted field is still open after the last byte."""
        return bool(self._inside[-1])

    def record_ends(self, file_ends: np.ndarray = _NO_FILE_ENDS) -> np.ndarray:
        """Return the exclusive end offset of each complete record.

        ``file_ends`` holds the offset just after each ``FILE_END`` sentinel.
        """
        end_offsets = self._outside(self._data == _LF) + 1
        terminator_lengths = 1 + (self._previous[end_offsets - 1] == _CR)
        terminator_lengths[np.searchsorted(end_offsets, file_ends)] = len(FILE_END)
        return end_offsets[np.diff(end_offsets, prepend=0) > terminator_lengths]

    def records(self, file_ends: np.ndarray) -> tuple[pa.ListArray, np.ndarray]:
        """Return the fields and end offset of every complete record.

        The buffer must not start ``inside`` a quoted field.
        """
        data = self._data
        record_ends = self.record_ends(file_ends)
        separators = self._outside((data == _COMMA) | (data == _LF))
        is_field_end = data[separators] == _COMMA
        cr_pos = separators[~is_field_end & (self._previous[separators] == _CR)] - 1
        drop_pos = np.concatenate(
            [separators, cr_pos, self._markup, file_ends - 3, file_ends - 2]
        )
        drop_pos.sort(kind="stable")
        drop_pos = drop_pos[np.diff(drop_pos, prepend=-1) > 0]

        is_field_end[np.searchsorted(separators, record_ends - 1)] = True
        ends = separators[is_field_end]
        offsets = np.concatenate([[0], ends - np.searchsorted(drop_pos, ends)]).astype(
            np.int32
        )
        validity_bitmap = np.packbits(np.diff(offsets) > 0, bitorder="little")
        buffers = [
            pa.py_buffer(a)
            for a in (validity_bitmap, offsets, np.delete(data, drop_pos))
        ]
        fields = pa.Array.from_buffers(pa.string(), len(ends), buffers)
        record_offsets = np.concatenate(
            [[0], np.searchsorted(ends, record_ends)]
        ).astype(np.int32)
        return pa.ListArray.from_arrays(record_offsets, fields), record_ends

    def _outside(self, mask: np.ndarray) -> np.ndarray:
        offsets = np.flatnonzero(mask)
        return offsets[~self._inside[np.searchsorted(self._runs, offsets)]]
