"""Flag bitsets stored as 64-bit words, so groups of any size can be aggregated with ``bit_or``."""

from __future__ import annotations

WORD_BITS = 64


def build_bitset(flags: str, flag_count: int) -> str:
    return f"array({', '.join(_words(flags, flag_count))})"


def bitset_union_agg(flags: str, flag_count: int) -> str:
    """Return SQL that aggregates a group's arrays of flag indices into one bitset."""
    return (
        f"array({', '.join(f'bit_or({word})' for word in _words(flags, flag_count))})"
    )


def intersection_size(left: str, right: str, flag_count: int) -> str:
    return " + ".join(
        f"bit_count({left}[{i}] & {right}[{i}])" for i in _word_indices(flag_count)
    )


def has_flag(bitset: str, flag_index: int) -> str:
    word_index, bit_index = divmod(flag_index, WORD_BITS)
    return f"(bit_get({bitset}[{word_index}], {bit_index}) = 1)"


def _words(flags: str, flag_count: int) -> list[str]:
    return [
        f"aggregate({flags}, 0L, (word, flag) -> "
        f"if(flag div {WORD_BITS} = {word_index}, word | shiftleft(1L, flag % {WORD_BITS}), word))"
        for word_index in _word_indices(flag_count)
    ]


def _word_indices(flag_count: int) -> range:
    return range((flag_count + WORD_BITS - 1) // WORD_BITS)
