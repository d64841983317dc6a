"""A zlib encoder (RFC 1950 and 1951) for images stored as deltas: the bytes that differ from the row above.

A plot has 13 million bytes, all of which a general-purpose compressor would scan. This encoder works from the deltas:
each changed byte is a literal, and the bytes between literals are back-references to the row above, or to the previous
byte along a horizontal edge.
"""

from functools import cache

import numpy as np

_SHORTEST, _LONGEST = 3, 258
_LITERAL_BITS, _END = 10, 256
# Huffman code lengths for literals, end-of-block and match lengths. The maximum match is by far the most frequent.
_SYMBOL_BITS = [_LITERAL_BITS] * 256 + [6] * 3 + [7] * 26 + [1]

Bits = tuple[int, int]


def _huffman_code(code: int, size: int) -> Bits:
    return int(f"{code:0{size}b}"[::-1], 2), size


def _concat_bits(*fields: Bits) -> Bits:
    bits = size = 0
    for value, width in fields:
        bits = bits | value % (1 << width) << size
        size = size + width
    return bits, size


@cache
def _build_code_tables(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build (bits, sizes) tables for the block header, each symbol, and each match length at distances width and 1."""
    symbols = [(0, 0)] * len(_SYMBOL_BITS)
    next_code = 0
    for size, symbol in sorted(
        (size, symbol) for symbol, size in enumerate(_SYMBOL_BITS)
    ):
        symbols[symbol] = _huffman_code(next_code >> (_LITERAL_BITS - size), size)
        next_code += 1 << (_LITERAL_BITS - size)
    dist_extra_bits = (width - 1).bit_length() - 2
    dist_symbol = 2 * dist_extra_bits + ((width - 1) >> dist_extra_bits)
    dist_above = _concat_bits((1, 1), (width - 1, dist_extra_bits))
    dist_left = (0, 1)

    def encode_match(length: int, dist: Bits) -> Bits:
        if length < _SHORTEST:
            return 0, 0
        if length > _LONGEST:
            return _concat_bits(
                encode_match(length - _SHORTEST, dist), encode_match(_SHORTEST, dist)
            )
        if length == _LONGEST:
            return _concat_bits(symbols[-1], dist)
        excess = length - _SHORTEST
        extra_bits = max(excess.bit_length() - 3, 0)
        return _concat_bits(
            symbols[_END + 1 + 4 * extra_bits + (excess >> extra_bits)],
            (excess, extra_bits),
            dist,
        )

    # A single final block with dynamic Huffman codes: the HLIT, HDIST and HCLEN counts, then four bits per code length.
    header = [
        (1, 1),
        (2, 2),
        (len(symbols) - 257, 5),
        (dist_symbol, 5),
        (15, 4),
        *[(0, 3)] * 3,
        *[(4, 3)] * 16,
    ]
    header += [
        _huffman_code(size, 4)
        for size in (*_SYMBOL_BITS, 1, *[0] * (dist_symbol - 1), 1)
    ]
    matches = [
        encode_match(length, dist)
        for length in range(_LONGEST + _SHORTEST)
        for dist in (dist_above, dist_left)
    ]
    return tuple(
        np.array(table, dtype=np.int64).T.copy() for table in (header, symbols, matches)
    )


def _pack_bits(bits: np.ndarray, sizes: np.ndarray) -> bytes:
    """Pack bit fields into contiguous bytes. Each field must be shorter than 64 bits."""
    starts = np.cumsum(sizes) - sizes
    shifts = starts & 63
    last_in_word = np.append(np.flatnonzero((shifts + sizes)[:-1] >= 64), len(bits) - 1)
    words = np.append(np.diff(np.cumsum(bits << shifts)[last_in_word], prepend=0), 0)
    words[1:] |= bits[last_in_word] >> 1 >> (63 - shifts[last_in_word])
    return words.astype("<i8").tobytes()[: (starts[-1] + sizes[-1] + 7) // 8]


def _find_literals(
    columns: np.ndarray, rows: np.ndarray, values: np.ndarray, width: int, height: int
) -> np.ndarray:
    """Return ``offset << 8 | byte`` for the first row, the deltas, gaps too short for a match, and an end sentinel."""
    required = np.append(np.arange(width), width * height) << 8
    literals = np.sort(
        np.append(required, (rows * width + columns) << 8 | values).astype(np.uint32)
    )
    offsets = literals >> 8
    steps = np.diff(offsets)
    gap_offsets = np.append(
        offsets[:-1][(steps == 2) | (steps == 3)] + 1, offsets[:-1][steps == 3] + 2
    )
    last_delta = np.searchsorted(
        columns * height + rows,
        gap_offsets % width * height + gap_offsets // width,
        "right",
    )
    return np.sort(
        np.append(
            literals,
            (gap_offsets << 8 | np.append(0, values)[last_delta]).astype(np.uint32),
        )
    )


def _checksum(
    columns: np.ndarray, rows: np.ndarray, values: np.ndarray, width: int, height: int
) -> bytes:
    """Compute the Adler-32 checksum. Each delta applies to the rest of its column, so both sums have a closed form."""
    rows_to_end = height - rows
    increments = np.diff(values.astype(np.int64), prepend=0) * rows_to_end
    s1 = 1 + int(increments.sum())
    s2 = (
        width * height
        + int(increments @ (width * (rows_to_end + 1) - 2 * columns)) // 2
    )
    return (s2 % 65521 << 16 | s1 % 65521).to_bytes(4, "big")


def deflate_changes(
    columns: np.ndarray, rows: np.ndarray, values: np.ndarray, width: int, height: int
) -> bytes:
    """Encode an image of ``height`` rows of ``width`` bytes as a zlib stream, given its row-to-row deltas.

    The deltas must be sorted by column, then by row. The image must be smaller than 2**24 bytes, and its first and
    last rows must be zero.
    """
    header, symbols, matches = _build_code_tables(width)
    literals = _find_literals(columns, rows, values, width, height)
    equals_next = np.diff(literals) == 1 << 8
    starts_run_of_five = (
        equals_next[:-3] & equals_next[1:-2] & equals_next[2:-1] & equals_next[3:]
    )
    inside_run = np.zeros(len(literals), dtype=bool)
    for offset in range(1, 1 + _SHORTEST):
        inside_run[offset : offset + len(starts_run_of_five)] |= starts_run_of_five
    literal_idx = np.flatnonzero(~inside_run)
    literals = literals[literal_idx].astype(np.int64)
    from_left = inside_run[literal_idx[:-1] + 1]

    gaps = np.diff(literals >> 8) - 1
    n_longest = np.maximum(gaps - _SHORTEST, 0) // _LONGEST
    remainder_idx = 2 * (gaps - n_longest * _LONGEST) + from_left
    output_idx = np.cumsum(n_longest + 1) - n_longest - 1
    longest_idx = 2 * _LONGEST + np.repeat(from_left, n_longest + 1)
    bits = matches[0][longest_idx]
    sizes = matches[1][longest_idx]
    bits[output_idx] = (
        symbols[0][literals[:-1] & 255] | matches[0][remainder_idx] << _LITERAL_BITS
    )
    sizes[output_idx] = _LITERAL_BITS + matches[1][remainder_idx]
    block = _pack_bits(
        np.r_[header[0], bits, symbols[0, _END]],
        np.r_[header[1], sizes, symbols[1, _END]],
    )
    return b"\x78\x01" + block + _checksum(columns, rows, values, width, height)
