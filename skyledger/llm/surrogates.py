"""Replace personal data by surrogates of the same type and format.

A surrogate comes from a keyed permutation of the characters that carry the value: digits
stay digits, and letters stay letters of their script and case.  Equal values get equal
surrogates in every document, so references stay intact, and since a permutation never
maps two values to one, different persons stay apart without any table of what was seen.
The permutation is a single cycle, so no value is its own surrogate.
First names known to a list are permuted within the names of their gender; where a
permuted value could meet one from such a list, it is permuted again.

Names are found after titles, by known first names, and where capitalised words follow each
other of which one is hardly ever written small: how common each word is in small letters,
or after an article, is counted over the whole corpus.  Every word of a name found is then replaced
wherever the same document has it again, so that short mentions stay linked.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Container, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from skyledger.llm.storage import stored

KINDS = ("email", "iban", "ip", "ipv6", "phone", "number", "name")

ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "αβγδεζηθικλμνξοπρστυφχψω", "абвгдежзийклмнопрстуфхцчшщъыьэюя")
#: Common first names by gender, Latin and then Cyrillic.
NAMES = (
    ("Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Lucia", "Maria", "Nora", "Paula", "Sara", "Sofia"),
    ("Adam", "Carlos", "Daniel", "David", "Felix", "Hugo", "Jonas", "Lucas", "Martin", "Pablo", "Peter", "Thomas"),
    ("Анна", "Елена", "Ирина", "Мария", "Ольга", "Татьяна"),
    ("Алексей", "Дмитрий", "Иван", "Михаил", "Николай", "Сергей"),
)

#: Words inside names that tell nothing about the person.
PARTICLES = frozenset("af al bin da dal de del della den der di dos du el la las le los ten ter van vom von y zu zum zur".split())
#: Words that end a name, and that are no name elsewhere even if a name has them.
COMMON = frozenset(
    "a and are as at be but by for from had has have he her his i if in is it my no not of on or our she so that the their then there"
    " they this to was we were what when where which who will with you your"
    " am auf aus bei das dem die ein eine er es hat ich im ist mit nicht oder sie und war wir".split()
)
#: Offices that follow a title without being a name.
OFFICES = ("Ambassador", "Chairman", "Chairwoman", "Chancellor", "Chair", "Governor", "Judge", "Justice", "Mayor", "Minister", "President", "Secretary", "Senator", "Speaker", "Bundeskanzler", "Bundeskanzlerin", "Bundespräsident", "Bürgermeister", "Bürgermeisterin", "Kollege", "Kollegin", "Ministerin", "Präsident", "Präsidentin", "Vorsitzende", "Vorsitzender")
#: Articles and other words after which a capitalised word is a noun or the name of a thing.
ARTICLES = "the a an this that these those our their its der die das den dem des ein eine einen einem einer eines kein keine im am zum zur vom le la les un une des du au aux el los las una del".split()
#: Words before names of places.
BEFORE_PLACES = frozenset("in at near across throughout bei nach à en dans vers hacia".split())
#: Capitalised words that make a name one of a place, an organisation or a day.
THINGS = frozenset(
    "new san santa saint st north south east west upper lower great mount lake river fort cape port city county street road avenue square park bridge island islands"
    " university college school institute museum church hospital airport station company corporation corp inc ltd llc gmbh ag group bank press times union party league club"
    " foundation society association committee council court act license"
    " january february march april june july august september october november december monday tuesday wednesday thursday friday saturday sunday"
    " januar februar märz mai juni juli oktober dezember montag dienstag mittwoch donnerstag freitag samstag sonntag".split()
)
#: A word counts as common from this share of all words that are written small or follow an article.
COMMON_SHARE = 1e-6
TITLES = ("Mr", "Ms", "Dr", "Mrs", "Herr", "Frau")

#: Characters of an IBAN by country.
IBAN_SIZES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}

_PLACES = {c: (a, k) for a in ALPHABETS for k, c in enumerate(a)}
_IBAN = "|".join(rf"(?:{'|'.join([c, c.lower()][k] for c in of.split() for k in (0, 1))})[0-9]{{2}}(?:[ -]?[0-9A-Za-z]){{{n - 4}}}" for n, of in IBAN_SIZES.items())
_HEX = "[0-9A-Fa-f]{1,4}"
_DIGIT = re.compile(r"\d")
#: All eight groups, or a gap and three groups, or a gap after a group that addresses in use begin with.
_IPV6 = (
    rf"(?:{_HEX}:){{7}}{_HEX}|{_HEX}(?::{_HEX})+::(?:{_HEX}(?::{_HEX})*)?|{_HEX}::{_HEX}(?::{_HEX})+|::{_HEX}(?::{_HEX})+"
    rf"|(?:[23][0-9A-Fa-f]{{3}}|[Ff][C-Fc-f][0-9A-Fa-f]{{2}})::(?:{_HEX})?"
)
#: Dates, with the hour if one follows; they are no numbers of persons or accounts.
_DATE = r"(?:(?:1[89]|20)\d\d(?P<mark>[-/.])[01]?\d(?P=mark)[0-3]?\d|[0-3]?\d(?P<point>[-/.])[01]?\d(?P=point)(?:1[89]|20)\d\d)(?:[ T]+[0-2]?\d:[0-5]\d(?::[0-5]\d)?)?(?![\w]|[ -]\d)"
#: Patterns in order of precedence.  Each begins with what rules out most places at once.
_PATTERNS = {
    "date": rf"(?=\d)(?P<date>{_DATE})",
    "email": r"(?P<email>(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+)",
    "iban": rf"(?P<iban>(?=[A-Za-z]{{2}}[0-9]{{2}})(?:{_IBAN})(?!\w))",
    "ipv6": rf"(?P<ipv6>(?<![\w:.])(?=[0-9A-Fa-f]{{0,4}}:)(?:{_IPV6})(?![\w:]|\.\d))",
    "numeric": r"(?=[\d+(])(?:(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    r"|(?P<phone>\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\w(])\(\d{3}\) ?\d{3}[.-]\d{4}(?!\d)"
    r"|(?<![\w.])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w]|[ .-]\d)|(?<![\w.])(?=(?:\.?\d){9,15}(?![\w]|\.\d))0\d{1,4}(?:\.\d{2,8})+)"
    r"|(?P<number>(?<![\w.])\d(?:[ -]?\d){8,18}(?![\w])))",
    "name": rf"(?P<name>(?<=[.ru] )(?:(?<=\bMr\. |\bMs\. |\bDr\. )|(?<=\bMrs\. |\bHerr |\bFrau ))(?!(?:{'|'.join(TITLES + OFFICES)}|and|und|or|oder)\b)[^\W\d_]+"
    rf"|(?=[{''.join(sorted({n[0] for names in NAMES for n in names}))}])"
    rf"\b(?:{'|'.join(form for names in NAMES for n in names for form in (n, n.upper()))})(?![^\W_]))",
}


@lru_cache
def _values(*left_out: str) -> re.Pattern:
    """Find values of all kinds but some; the first check, which they share, rules out places inside words."""
    return re.compile(rf"(?:(?<!\w)|(?=\+))(?:{'|'.join(p for kind, p in _PATTERNS.items() if kind not in left_out)})")


def _values_for(text: str) -> re.Pattern:
    """The cheapest pattern that finds all values of this text: most texts have no sign that every address needs."""
    left_out = ["email"] if "@" not in text else []
    if "::" not in text and text.count(":") < 7:
        left_out.append("ipv6")
    if not _DIGIT.search(text):
        left_out += "date", "iban", "numeric"
    return _values(*left_out)


def _ranges(chosen: Callable[[str], bool], end: int = 0x20000) -> str:
    """The ranges of all characters chosen, as a regular expression states them."""
    codes = [k for k in range(end) if chosen(unicodedata.category(chr(k)))]
    starts = [k for n, k in enumerate(codes) if not n or codes[n - 1] != k - 1]
    ends = [k for n, k in enumerate(codes) if n + 1 == len(codes) or codes[n + 1] != k + 1]
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends))


#: Combining marks stand inside words of many scripts.
_LETTERS = re.compile(rf"[^\W\d_](?:[^\W\d_]|[{_ranges(lambda c: c[0] == "M")}])*")
#: Classes of characters under 0x10000 are looked up in a table; longer ones are walked range by range.
_CAPITAL = f"[{_ranges(lambda c: c == 'Lu', 0x10000)}]"
_NAME_WORD = rf"{_CAPITAL}(?:['’]{_CAPITAL})?[^\W\d_]+"
#: Two to four capitalised words in a row, with initials or particles between them.
#: It begins with the capital, which rules out most places at once, and looks back from there.
_FULL_NAME = re.compile(rf"{_CAPITAL}(?<![\w'’-].)(?:['’]{_CAPITAL})?[^\W\d_]+(?:(?: {_CAPITAL}\.)*(?: (?:{'|'.join(sorted(PARTICLES))}))*[ -]{_NAME_WORD}){{1,3}}(?![\w-])")
_LAST_WORD = re.compile(r"([^\W\d_]+) $")


@lru_cache(maxsize=1)
def _other_places() -> dict[str, tuple[str, int]]:
    """Alphabets of all further letters and digits: those of one script and block that are alike in case and accents."""
    groups = defaultdict(list)
    for code in range(128, sys.maxunicode + 1):
        c = chr(code)
        if not c.isalnum() or c in _PLACES or _small(c) != c:
            continue
        if c.isdecimal():
            groups["digits", code - unicodedata.decimal(c)].append(c)
            continue
        block = next((a for a, b in ((0x4E00, 0xA000), (0xAC00, 0xD7A4)) if a <= code < b), code >> 8)
        cased = _small(c.upper()) == c != c.upper()
        if not cased and unicodedata.category(c) in ("Ll", "Lu"):
            block = code >> 12
        groups[unicodedata.name(c, "").split(" ")[0], block, cased, unicodedata.decomposition(c) != ""].append(c)
    alone = {cased: [g[0] for k, g in groups.items() if len(g) == 1 and (k[2:3] == (True,)) == cased] for cased in (True, False)}
    alphabets = [*("".join(g) for g in groups.values() if len(g) > 1), *map("".join, alone.values())]
    return {c: (a, k) for a in alphabets for k, c in enumerate(a)}


def _small(c: str) -> str:
    """The small form of a capital, where the two are single characters that give each other."""
    small = c.lower()
    return small if len(small) == 1 and small.upper() == c else c


def _place(c: str) -> tuple[str, int] | None:
    return _PLACES.get(c) or (None if c.isascii() else _other_places().get(c))


def _mixed(values: list[int], sizes: list[int], key: bytes, back: bool = False) -> list[int]:
    """A keyed permutation of all sequences whose k-th value lies below the k-th size (a Feistel network), or its inverse."""
    values, half = list(values), len(values) // 2
    for turn in reversed(range(8)) if back else range(8):
        fixed, changed = (range(half), range(half, len(values))) if turn % 2 else (range(half, len(values)), range(half))
        seed = key + bytes([turn]) + repr((sizes, [values[k] for k in fixed])).encode()
        stream = hashlib.shake_256(seed).digest(4 * len(changed) or 1)
        for n, k in enumerate(changed):
            step = int.from_bytes(stream[4 * n : 4 * n + 4], "little")
            values[k] = (values[k] + (-step if back else step)) % sizes[k]
    return values


@lru_cache(maxsize=256)
def _cycle(size: int, key: bytes) -> list[int]:
    """What follows each value below `size` in a keyed order of them all."""
    order = sorted(range(size), key=lambda v: hashlib.sha256(key + v.to_bytes(4, "little")).digest())
    after = dict(zip(order, order[1:] + order[:1]))
    return [after[v] for v in range(size)]


def permute(values: list[int], sizes: list[int], key: bytes) -> list[int]:
    """The next sequence in a keyed order of all sequences whose k-th value lies below the k-th size."""
    if len(values) == 1:
        return [_cycle(sizes[0], key)[values[0]]]
    values = _mixed(values, sizes, key)
    for k, size in enumerate(sizes):
        values[k] = (values[k] + 1) % size
        if values[k]:
            break
    return _mixed(values, sizes, key, back=True)


def permute_text(text: str, key: bytes) -> str:
    """Permute letters and digits within their alphabets; other characters and the cases stay."""
    small = [_small(c) for c in text]
    places = [(k, *place) for k, c in enumerate(small) if (place := _place(c))]
    drawn = permute([v for _, _, v in places], [len(a) for _, a, _ in places], key)
    result = list(text)
    for (k, alphabet, _), value in zip(places, drawn):
        result[k] = alphabet[value] if small[k] == text[k] else alphabet[value].upper()
    return "".join(result)


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str, first: int, key: bytes, checked: bool = False) -> str:
    """Permute the digits from the `first` on as one number, whatever stands between them; card numbers keep their validity."""
    digits = "".join(c for c in text if c.isdecimal())
    changed = digits[:first] + permute_text(digits[first:], key)
    while checked and _luhn(changed) != _luhn(digits):
        changed = digits[:first] + permute_text(changed[first:], key)
    new = iter(changed)
    return "".join(next(new) if c.isdecimal() else c for c in text)


def _name_word(word: str, key: bytes) -> str:
    """The surrogate of one word of a name, the same at every place in a name and in every case."""
    plain = word.capitalize()
    for names in NAMES:
        if plain in names:
            order = sorted(names, key=lambda n: hashlib.sha256(key + n.encode()).digest())
            changed = order[(order.index(plain) + 1) % len(names)]
            return changed.upper() if word.isupper() else changed.lower() if word.islower() else changed
    changed = permute_text(word, key)
    while any(changed.capitalize() in names for names in NAMES):
        changed = permute_text(changed, key)
    return changed


def _may_name(word: str) -> bool:
    """Whether a word is written like a name: with a capital, or in a script without capitals."""
    return word[0] == word[0].title()


def _name_end(text: str, start: int) -> int:
    """Where the name ends whose first word begins at `start`; in scripts without capitals, after three words at most."""
    first = word = _LETTERS.match(text, start)
    end, n_caseless = first.end(), 0
    while True:
        n_caseless += word[0][0].lower() == word[0][0].title()
        at = word.end() + (len(word[0]) == 1 and text.startswith(".", word.end()))
        joined = text[at : at + 1] in ("-", "'", "’")
        word = _LETTERS.match(text, at + 1) if joined or text[at : at + 1] in (" ", "\xa0") else None
        if word is None or word[0] in TITLES or word[0].lower() in COMMON or n_caseless == 3:
            return end
        if _may_name(word[0]):
            end = word.end()
        elif first[0].islower() and first.end() == end and not joined:
            return word.end()
        elif word[0] not in PARTICLES:
            return end


def _full_names(text: str, start: int, end: int, common: Container[str]) -> Iterator[tuple[int, int]]:
    """Where names of several words stand between two places of a text, told by the words around and by rare ones in them."""
    for match in _FULL_NAME.finditer(text, start, end):
        at, words = match.start(), list(_LETTERS.finditer(text, *match.span()))
        before = _LAST_WORD.search(text, max(0, at - 30), at)
        # The first word of a sentence has a capital in any case.
        while words and (words[0][0].lower() in COMMON or not before and words[0][0].lower() in common):
            before = words.pop(0)
        plain = [w[0].lower() for w in words]
        if len(set(plain) - PARTICLES) < 2 or any(w in THINGS or w in COMMON for w in plain) or any(w[0].isupper() and len(w[0]) > 1 for w in words):
            continue
        if before and (before[0].strip().lower() in BEFORE_PLACES or before[0].strip().lower() in ARTICLES):
            continue
        if any(w not in common and w not in PARTICLES for w in plain):
            yield words[0].start(), words[-1].end()


def find_personal_data(text: str, common: Container[str] | None = None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all values in order, with every mention of a name that the text has elsewhere.

    Names without a title or a known first name are only looked for if the `common` words are given.
    """
    found, at, known, values = [], 0, set(), _values_for(text)
    while match := values.search(text, at):
        start, at = match.span()
        if match.lastgroup == "date":
            continue
        if match.lastgroup == "name":
            at = _name_end(text, start)
            words = (w for w in _LETTERS.findall(text[start:at]) if len(w) > 1 or ord(w) > 0x2E80)
            known.update(w.lower() for w in words if _may_name(w) and w.lower() not in COMMON | PARTICLES)
        found.append((start, at, match.lastgroup))
    if common is not None:
        gaps = zip([0, *(end for _, end, _ in found)], [*(start for start, _, _ in found), len(text)])
        names = [name for gap in gaps for name in _full_names(text, *gap, common)]
        known.update(w.lower() for start, end in names for w in _LETTERS.findall(text[start:end]) if len(w) > 1 and _may_name(w) and w.lower() not in common)
        found = sorted([*found, *((start, end, "name") for start, end in names)])
    if not known:
        return found
    mentions, at = [], 0
    for start, end, _ in [*found, (len(text), len(text), "")]:
        for word in _LETTERS.finditer(text, at, start):
            plain = word[0].lower()
            genitive = plain not in known and plain.endswith("s") and plain[:-1] in known
            if _may_name(word[0]) and (genitive or plain in known):
                mentions.append((word.start(), word.end() - genitive, "name"))
        at = end
    return sorted(found + mentions)


def _iban(value: str, key: bytes) -> str:
    """Permute what follows the country and the check digits; these are made to be as right or wrong as they were."""

    def due(account: str) -> int:
        return 98 - int("".join(str(int(c, 36)) for c in account + value[:2] + "00" if c.isalnum())) % 97

    account = permute_text(value[4:], key + value[:2].upper().encode())
    return f"{value[:2]}{(due(account) + int(value[2:4]) - due(value[4:])) % 100:02d}{account}"


def _ipv6(value: str, key: bytes) -> str:
    """Permute the address, whatever its notation; the surrogate has all eight groups."""
    try:
        address = ipaddress.IPv6Address(value).packed
    except ValueError:
        return value
    groups = permute([int.from_bytes(address[k : k + 2]) for k in range(0, 16, 2)], [65536] * 8, key)
    changed = ":".join(f"{g:x}" for g in groups)
    return changed.upper() if value.isupper() else changed


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of one value; equal values in other notations get the same one."""
    key = hashlib.sha256(key + kind.encode()).digest()
    if kind == "email":
        address, top = value.rsplit(".", 1)
        return f"{permute_text(address, key)}.{top}"
    if kind == "iban":
        return _iban(value, key)
    if kind == "ipv6":
        return _ipv6(value, key)
    if kind == "ip":
        changed = ".".join(map(str, permute([int(v) for v in value.split(".")], [256] * 4, key)))
        digit = next(c for c in reversed(value) if c.isdecimal())
        return changed.translate({48 + k: ord(digit) - int(digit) + k for k in range(10)})
    if kind == "phone":
        country = re.match(r"\+(\d+)[ .(-]|(1)[ .-]", value)
        return _digits(value, len(country[1] or country[2]) if country else 0, key)
    if kind == "number":
        return _digits(value, 0, key, checked=True)
    return _LETTERS.sub(lambda word: word[0] if word[0] in PARTICLES else _name_word(word[0], key), value)


def replace_values(text: str, key: bytes, common: Container[str] | None = None) -> tuple[str, int]:
    """The text with surrogates, and the number of values replaced."""
    parts, at, n_replaced = [], 0, 0
    for start, end, kind in find_personal_data(text, common):
        changed = surrogate(kind, text[start:end], key)
        parts += text[at:start], changed
        at, n_replaced = end, n_replaced + (changed != text[start:end])
    return "".join([*parts, text[at:]]), n_replaced


def common_words(docs: DataFrame, text_col: str = "text") -> frozenset[str]:
    """Words that the corpus often writes small or puts after an article, so that a capital alone makes no name of them.

    Each has at least COMMON_SHARE of all such places, so there are at most 1 / COMMON_SHARE of them.
    """
    small = F.regexp_extract_all(text_col, F.lit(r"(?<![\p{L}\p{M}])\p{Ll}[\p{L}\p{M}]*"), F.lit(0))
    after = F.regexp_extract_all(text_col, F.lit(rf"(?<![\p{{L}}\p{{M}}])(?i:{'|'.join(ARTICLES)}) (\p{{Lu}}[\p{{L}}\p{{M}}]*)"), F.lit(1))
    counts = stored(docs.select(F.explode(F.concat(small, after)).alias("word")).groupBy(F.lower("word").alias("word")).count(), "word-counts")
    least = (counts.agg(F.sum("count")).first()[0] or 0) * COMMON_SHARE
    return frozenset(r.word for r in counts.where(F.col("count") >= least).select("word").toLocalIterator())


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """All documents with surrogates in their texts, and n_replaced, the number of values replaced.

    The same key gives the same surrogates in every run; keep it as secret as the texts.
    NULL and empty texts stay as they are.  A column named n_replaced is overwritten.
    """
    rows = docs.drop("n_replaced")
    at, secret = rows.columns.index(text_col), key.encode()
    common = docs.sparkSession.sparkContext.broadcast(common_words(docs, text_col))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [replace_values(text.as_py(), secret, common.value) if text.is_valid else (None, 0) for text in batch.column(at)]
            columns = batch.columns
            columns[at] = pa.array([text for text, _ in done], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in done], pa.int32())], names=[*batch.schema.names, "n_replaced"])

    return rows.mapInArrow(replace, StructType([*rows.schema, StructField("n_replaced", IntegerType())]))
