"""Normalization of homoglyphs and leetspeak used to evade word filters."""

import re
import unicodedata

# Cyrillic, Greek and phonetic homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "АаΑαɑᴀ",
    "b": "ВвЬьΒβʙ",
    "c": "Ссϲςᴄ",
    "d": "Ԁԁᴅđ",
    "e": "ЕеЄєΕεᴇ",
    "f": "ꜰƒ",
    "g": "Ԍԍɡɢ",
    "h": "НнҺһΗʜ",
    "i": "ІіӀӏΙιıɪİ",
    "j": "Јјϳᴊ",
    "k": "КкΚκᴋ",
    "l": "ʟłŁ",
    "m": "МмΜᴍ",
    "n": "пΝηɴ",
    "o": "ОоΟοσᴏøØ",
    "p": "РрΡρᴘ",
    "q": "Ԛԛ",
    "r": "гʀ",
    "s": "Ѕѕꜱ",
    "t": "ТтΤτᴛ",
    "u": "υμᴜ",
    "v": "Ѵѵνᴠ",
    "w": "Ԝԝωᴡ",
    "x": "ХхΧχ",
    "y": "УуΥγʏ",
    "z": "Ζᴢ",
}
# Digits and symbols used as letters. "1" may be "i" or "l", so it is resolved during matching.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_SUBSTITUTIONS |= {"@": "a", "$": "s", "!": "1", "|": "1"}

HOMOGLYPHS_TO_LATIN = str.maketrans(
    {glyph: latin for latin, glyphs in HOMOGLYPHS.items() for glyph in glyphs}
)
LEET_TO_LETTERS = str.maketrans(LEET_SUBSTITUTIONS)
PUNCTUATION_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
# Anything but ASCII and the accented letters of Western European languages.
UNCOMMON_CHARS_PATTERN = re.compile(r"[^\x00-\x7fÀ-ÖÙ-öù-ÿ]+")
# Matches digits adjacent to a letter, "@" and "$" before a letter, and "!" and "|" between letters.
LEET_PATTERN = re.compile(
    r"[0-9@$!|](?<![0-9@$!|].)(?:"
    r"(?<=[^\W\d_].)(?:[0-9@$!|]*+(?=[^\W\d_])|(?<=[0-9])[0-9]*+)"
    r"|(?<![!|])[0-9@$!|]*+(?=[^\W\d_]))"
)


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, normalizing homoglyphs and leetspeak.

    Invisible characters are removed. Accents are preserved because they distinguish words.
    """
    if not text.isascii():
        text = UNCOMMON_CHARS_PATTERN.sub(
            _normalize_letters, unicodedata.normalize("NFKC", text)
        )
    text = LEET_PATTERN.sub(lambda run: run[0].translate(LEET_TO_LETTERS), text.lower())
    return text.encode().translate(PUNCTUATION_TO_SPACES).decode().split()


def _normalize_letters(run: re.Match[str]) -> str:
    letters = run[0].translate(HOMOGLYPHS_TO_LATIN)
    return letters if letters.isalpha() else "".join(map(_normalize_character, letters))


def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf" or "̀" <= character <= "ͯ":
        return ""
    return character if category[0] in "LMN" else " "
