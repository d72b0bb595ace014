"""Normalize obfuscated spellings, such as homoglyphs and leetspeak, for lexicon matching."""

import unicodedata

import numpy as np

# Cyrillic and Greek homoglyphs of each Latin letter.
_HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һнНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Leetspeak digits and symbols, mapped to the letters they replace.
_DIGIT_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
_SYMBOL_SUBSTITUTIONS = {"!": "i", "$": "s", "@": "a"}

# All homoglyphs are in the first two Unicode planes; higher code points are left unchanged.
_FOLDED_CODE_POINTS = 0x20000
_SPACE, _LETTER, _DIGIT, _SIGN = range(4)


class TextNormalizer:
    """Normalize text to lowercase words, separated and surrounded by single spaces.

    Full-width letters, bold letters and homoglyphs map to plain letters, and invisible characters
    are removed. Leetspeak is decoded in words that contain a letter: digits in any position, and
    symbols unless they are trailing. Accents are preserved because they distinguish words.
    """

    def __init__(self):
        to_latin = {
            glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
        }
        characters = map(chr, range(_FOLDED_CODE_POINTS))
        self._plain = np.array(
            [_fold(to_latin.get(char, char), to_latin) for char in characters], "<u4"
        )
        self._kinds = np.full(128, _LETTER, np.uint8)
        self._letters = np.arange(128, dtype="<u4")
        self._kinds[ord(" ")] = _SPACE
        self._kinds[ord("0") : ord("9") + 1] = _DIGIT
        self._kinds[[ord(symbol) for symbol in _SYMBOL_SUBSTITUTIONS]] = _SIGN
        for leet_char, letter in (_DIGIT_SUBSTITUTIONS | _SYMBOL_SUBSTITUTIONS).items():
            self._letters[ord(leet_char)] = ord(letter)

    def __call__(self, text: str) -> str:
        normalized = unicodedata.normalize("NFKC", f" {text} ")
        codes = np.frombuffer(normalized.encode("utf-32-le"), "<u4")
        codes = np.where(
            codes < _FOLDED_CODE_POINTS, self._plain.take(codes, mode="clip"), codes
        )
        codes = codes[codes > 0]
        char_types = self._kinds.take(codes, mode="clip")
        if char_types.max() > _LETTER:
            self._spell_out(codes, char_types)
        in_word = codes != ord(" ")
        return (
            codes[in_word | np.append(True, in_word[:-1])].tobytes().decode("utf-32-le")
        )

    def _spell_out(self, codes: np.ndarray, char_types: np.ndarray) -> None:
        symbols = np.flatnonzero(char_types == _SIGN)
        non_symbols = np.flatnonzero(char_types != _SIGN)
        next_idx = np.searchsorted(non_symbols, symbols)
        is_leading = (char_types[non_symbols[next_idx - 1]] == _SPACE) & (
            codes[symbols] == ord("!")
        )
        codes[symbols[is_leading | (char_types[non_symbols[next_idx]] == _SPACE)]] = (
            ord(" ")
        )

        spaces = np.flatnonzero(codes == ord(" "))
        has_letter = np.logical_or.reduceat(char_types == _LETTER, spaces)
        positions = np.flatnonzero(char_types > _LETTER)
        positions = positions[
            has_letter[np.searchsorted(spaces, positions, "right") - 1]
        ]
        codes[positions] = self._letters[codes[positions]]


def _fold(character: str, to_latin: dict[str, str]) -> int:
    """Return the normalized code point of a character, or 0 if it should be dropped."""
    category = unicodedata.category(character)
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return 0
    if category[0] not in "LMN" and character not in _SYMBOL_SUBSTITUTIONS:
        return ord(" ")
    lower = character.lower()[0]
    return ord(to_latin.get(lower, lower))
