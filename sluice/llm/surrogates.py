"""Personal data replaced by surrogates that keep the text natural.

E-mail and network addresses, phone, card, account and social security numbers, secrets and names
of persons are found in the text. Each distinct entity gets a surrogate drawn from a keyed hash, so
the same person or number has the same surrogate everywhere. It has the entity's format: digits for
digits, letters for letters, a valid check digit for a valid one, a given name of the same gender, a
surname in the same script. All surrogates of the corpus are compared, and an entity whose surrogate
another entity has, or is, draws again.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.columns import free_names
from sluice.session import stage

#: Common given names by gender, in English, German, French and Spanish.
FEMALE = ("Alice Amélie Ana Andrea Anna Camille Carla Carmen Caroline Charlotte Chloé Christine Claire Clara Elena Elizabeth Emily Emma "
          "Eva Hannah Heike Inès Isabel Jennifer Jessica Julia Karen Katharina Laura Léa Linda Lucía Lucie Manon Maria María Marie Mary Monika "
          "Nicole Olivia Patricia Petra Sabine Sarah Sofía Sophie Susan Ursula").split()
MALE = ("Alejandro Andreas Antoine Antonio Carlos Charles Christian Christopher Daniel David Diego Fernando Frank François Hans Henri Hugo "
        "James Javier Jean John José Jürgen Juan Julien Klaus Louis Lucas Luis Manuel Martin Matthew Michael Miguel Nicolas Pablo Patrick Paul "
        "Peter Philippe Pierre Richard Robert Stefan Thomas Tobias William Wolfgang").split()
FEMALE_TITLES = "Mrs Ms Miss Frau Madame Mme Mademoiselle Señora Señorita Sra Srta".split()
MALE_TITLES = "Mr Herr Monsieur Señor Sr".split()
#: More given names by gender that are found in texts, also in Cyrillic and Greek letters.
FEMALE += ("Abigail Alexandra Alicia Amanda Amy Angela Angelika Anja Anke Anne Annette Antje Ashley Astrid Aurélie Barbara Beatriz Betty Birgit Brenda "
               "Brigitte Carol Catherine Cécile Céline Cristina Cynthia Deborah Delphine Donna Dorothy Élodie Émilie Erika Françoise Gabriele Heather Helen Helga "
               "Ingrid Isabelle Jana Jane Joan Josefa Joyce Judith Julie Karin Katharine Katja Kathleen Kelly Kerstin Kimberly Lena Lisa Lucy Manuela Margaret "
               "Margarita Marina Marta Martina Megan Melissa Mercedes Michelle Mónica Nadine Nancy Natalie Nathalie Nina Pamela Pauline Pilar Rachel Raquel Rebecca "
               "Renate Rosa Ruth Samantha Sandra Sharon Silke Silvia Simone Sonia Stefanie Stephanie Susanne Sylvie Teresa Ute Valérie Véronique Victoria Virginia "
               "Анна Анастасия Валентина Вера Виктория Дарья Екатерина Елена Ирина Ксения Людмила Мария Надежда Наталья Ольга Светлана Татьяна Юлия "
               "Αικατερίνη Άννα Βασιλική Ελένη Κατερίνα Μαρία Σοφία").split()
MALE += ("Adam Alain Albert Alberto Alexander Alfred Álvaro Andrew André Ángel Anthony Arthur Benjamin Bernard Bernd Brian Bruno Christoph Claude Dennis Dieter "
             "Dominik Donald Edward Emilio Enrique Eric Felipe Felix Florian Francisco Frédéric Friedrich Gary George Georg Gérard Gerhard Gregory Guillaume "
             "Günter Harald Heinrich Heinz Helmut Henry Horst Ignacio Jack Jacob Jacques Jan Jason Jeffrey Jens Jérôme Joachim Jonas Jonathan Jorge Joseph Joshua Josef "
             "Kenneth Kevin Larry Laurent Lukas Manfred Marc Marco Marcel Mario Markus Matthias Max Nicholas Olivier Oscar Otto Pascal Pedro Rafael Rainer Ralf Ramón "
             "Raúl Ricardo Roberto Roger Ronald Rudolf Ryan Samuel Scott Sebastian Sergio Simon Stephen Steven Sven Thierry Timothy Torsten Uwe Vicente Vincent Walter Werner "
             "Александр Алексей Андрей Борис Владимир Дмитрий Иван Игорь Михаил Николай Олег Павел Пётр Сергей Юрий "
             "Αλέξανδρος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος").split()
TITLES = [*FEMALE_TITLES, *MALE_TITLES, "Dr", "Prof"]

#: Months and weekdays that are also surnames or begin a sentence: alone they are no mention of a person.
CALENDAR = frozenset("january march april may june july august monday friday sunday januar märz mai juni juli montag freitag sonntag "
                     "janvier mars avril juin juillet août lundi marzo abril mayo junio julio agosto lunes domingo".split())


def _without_marks(text: str) -> str:
    """``text`` without the accents of its Latin letters, as many people type it."""
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)) if text[:1] < "\u0370" else text


_GENDER = dict.fromkeys(FEMALE, "given_f") | dict.fromkeys(MALE, "given_m")
#: The given names as they are written: also without accents, and in capitals.
_WRITTEN = {form: kind for name, kind in _GENDER.items() for plain in (_without_marks(name), name) for form in (plain.upper(), plain)}
_HINTS = frozenset([*_WRITTEN, *TITLES])
_WORD = re.compile(r"[^\W\d_]+")
_NAME = re.compile(rf"\b(?:(?P<title>{'|'.join(TITLES)})\b\.?[  ]+)?(?P<names>[^\W\d_]+(?:['’-][^\W\d_]+)*(?:[  ]+[^\W\d_]+(?:['’-][^\W\d_]+)*){{0,2}})")
_CAPITALISED = re.compile(r"(?<![^\W\d_])[^\W\d_a-z][^\W\d_]+(?=[  ]+([^\W\d_a-z][^\W\d_]+))")
#: What stands before a version or section number that looks like a network address.
_VERSION = re.compile(r"(?i:(?<![^\W\d_])(?:v|ver|version|release|build|section|abschnitt|kapitel|chapter|chapitre|capítulo)\.?[  ]?)\Z")
_EMAIL = re.compile(r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_NUMBERS = re.compile(
    r"(?P<secret>(?i:(?:passw(?:or)?[dt]|pwd|kennwort|mot de passe|contraseña)[\"']?\s*[:=]\s*[\"']?)(?P<password>(?=[^\s\"'<>]*[^\W_])[^\s\"'<>]{3,}[^\s\"'<>.,;:)])"
    r"|(?i:(?:token|secret|api[_-]?key|access[_-]?key)[\"']?\s*[:=]\s*[\"']?)(?P<value>[\w/+=.-]{12,})"
    r"|\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_\w{30,}|sk-[\w-]{20,})\b)"
    rf"|(?<![\w.])(?P<ip>(?:{_OCTET}\.){{3}}{_OCTET})(?![\w]|\.\d)"
    r"|\b(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
    r"|(?<![\w+])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])"
    r"|(?<![\w+])(?P<card>\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{1,4}(?:(?P=gap)\d{1,3})?|\d{4}(?P<gap2>[ -])\d{6}(?P=gap2)\d{4,5})(?![\w-])"
    r"|(?<![\w+])(?<!\d[./-])(?<![€$£])(?<![€$£] )(?P<phone>(?:\+|00)\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|0[1-9](?:[ .-]?\d{2}){4}|(?:\(0\d{2,4}\) ?|0\d{2,4}(?: ?[/-] ?| ))\d{3,8}(?:[ -]\d{1,5}){0,3}|[6-9]\d{2}(?: \d{3}){2}|[6-9]\d{2}(?: \d{2}){3}|[89]\d \d{3} \d{2} \d{2})"
    r"(?!\w|[./-]\d|[  ]?(?:[€$£%]|(?:EUR|USD|GBP|CHF|[Ee]uros?|[Dd]ollars?|[Pp]ounds?|[Pp]esos?|[Ff]rancs?|[Ff]ranken)\b))")
#: What every match of ``_NUMBERS`` holds.
_NUMBER_HINT = re.compile(r"\d|(?i:token|secret|passw|pwd|kennwort|mot de passe|contraseña|key)|gh[pousr]_|sk-")

_ONSETS, _VOWELS, _ENDINGS = "b br d dr f fr g gr h k kl l m n p r s st t tr v w".split(), "a e i o u".split(), "nd rt ll s n r m ck lt".split()
_MAX_DRAWS = 50


def _is_private(kind: str, plain: str, text: str, start: int) -> bool:
    """Whether a number that looks like private data is: cards and accounts have valid check digits."""
    if kind == "card":
        return _luhn(plain) == 0 and not (len(plain) == 13 and plain.startswith(("978", "979")))  # book numbers
    if kind == "iban":
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    if kind == "phone":
        return not plain.endswith("000000")  # a round amount
    return kind != "ip" or not _VERSION.search(text, max(0, start - 12), start)


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, value)`` of each entity in order; spellings of one entity share the value."""
    found = []
    if "@" in text:
        found += [(m.start(), m.end(), "email", m[0].lower()) for m in _EMAIL.finditer(text)]
    if _NUMBER_HINT.search(text):
        for m in _NUMBERS.finditer(text):
            kind = m.lastgroup
            start, end = m.span("value") if m["value"] else m.span("password") if m["password"] else m.span()
            value = m[0].lower() if kind == "ip" else text[start:end] if kind == "secret" else re.sub(r"[^0-9A-Za-z]", "", m[0])
            if _is_private(kind, value, text, start):
                found.append((start, end, kind, value))
    names = _addressed(text, [value for _, _, kind, value in found if kind == "email"])
    if not _HINTS.isdisjoint(_WORD.findall(text)):
        names += _names(text)
    if names:
        found += names + _further_mentions(text, names)
    out, at = [], 0
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if entity[0] >= at:
            out.append(entity)
            at = entity[1]
    return out


def _addressed(text: str, emails: list[str]) -> list[tuple[int, int, str, str]]:
    """Two capitalised words that a mail address in the text is made of: its owner's name."""
    owners = {frozenset(parts) for e in emails if len(parts := re.findall(r"[^\W\d_]{2,}", e.partition("@")[0])) == 2}
    out = []
    for m in _CAPITALISED.finditer(text) if owners else ():
        if frozenset(_without_marks(w).lower() for w in (m[0], m[1])) in owners:
            given = _WRITTEN.get(m[0], "given_x")
            out += [(*m.span(), given, m[0].casefold()), (*m.span(1), "surname", m[1].casefold())]
    return out


def _names(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Given names and surnames after a title, or a common given name with a surname."""
    at = 0
    while m := _NAME.search(text, at):
        words = [w for w in re.finditer(r"[^\s]+", m["names"])]
        start, taken = m.start("names"), []
        # a name in capitals stands out from its sentence; in a text of capitals nothing tells where it ends
        loud = len(words) > 1 and words[0][0] in _WRITTEN and words[0][0].isupper() and words[1][0].isupper() and len(words[1][0]) > 1 and not any(
            w.isupper() for w in _WORD.findall(text[max(0, start - 15) : start])[-1:] + _WORD.findall(text[start + words[1].end() :][:15])[:1])
        for w in words[:2] if loud else words:
            if not w[0][0].isupper() or w[0].isupper() and len(w[0]) > 1 and not loud or w[0] in TITLES:
                break
            taken.append(w)
        known = _WRITTEN.get(taken[0][0].partition("-")[0]) if taken else None
        at = start + (taken[-1].end() if taken and (m["title"] or known) else words[0].end())
        if not taken or not m["title"] and (not known or len(taken) < 2):
            continue
        title = "given_f" if m["title"] in FEMALE_TITLES else "given_m" if m["title"] in MALE_TITLES else "given_x"
        for i, w in enumerate(taken):
            kind = (known or title) if i == 0 and (known or len(taken) > 1) else "surname"
            yield start + w.start(), start + w.end(), kind, w[0].casefold()


def _further_mentions(text: str, names: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str, str]]:
    """Every place of the names found in a text, also where one stands alone."""
    kinds: dict[str, str] = {}
    for _, _, kind, value in names:
        if len(value) > 1 and value not in CALENDAR:
            kinds.setdefault(value, kind)
    known = {(start, end) for start, end, _, _ in names}
    spelled = sorted({text[a:b] for a, b, _, value in names if value in kinds}, key=len, reverse=True)
    if not spelled:
        return []
    either = "|".join(re.escape(s) for x in spelled for s in dict.fromkeys((x, x.upper())))
    places = re.finditer(rf"(?<![^\W\d_])(?:{either})(?![^\W\d_])", text)
    return [(m.start(), m.end(), kinds[v], v) for m in places if m.span() not in known and (v := m[0].casefold()) in kinds]


def _numbers(key: bytes, *parts: str) -> Callable[[int], int]:
    """A stream of keyed numbers: each call gives one below its argument."""
    seed, state = hmac.new(key, "\x1f".join(parts).encode(), hashlib.sha256).digest(), [0, 0]

    def below(n: int) -> int:
        if state[1] < 1 << 64:
            state[0] += 1
            state[1] = int.from_bytes(hashlib.sha256(seed + state[0].to_bytes(4, "big")).digest()) | 1 << 256
        state[1], x = divmod(state[1], n)
        return x

    return below


def _like(c: str, below: Callable[[int], int]) -> str:
    """Another character of the same kind: digit for digit, letter for letter of the same script and case."""
    if c.isdecimal():
        return str(below(10))
    if not c.isalpha():
        return c
    if c.isascii():
        return chr((97 if c.islower() else 65) + below(26))
    first = ord(c) & ~31
    near = [x for x in map(chr, range(first, first + 32)) if x.isalpha() and x.islower() == c.islower()]
    return near[below(len(near))]


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


@lru_cache(maxsize=4)
def _other_names(key: bytes) -> dict[tuple[str, str], str]:
    """The surrogate of each listed given name: the next one of its gender and script in a keyed order.

    So none is its own surrogate, and no two of a gender share one.
    """
    pools: dict[tuple[str, str], list[str]] = {}
    for name, kind in _GENDER.items():
        pools.setdefault((kind, unicodedata.name(name[0]).split()[0]), []).append(name.lower())
    out = {}
    for (kind, _), names in pools.items():
        names.sort(key=lambda n: hmac.new(key, n.encode(), hashlib.sha256).digest())
        out |= {(kind, a.casefold()): b for a, b in zip(names, names[1:] + names[:1], strict=True)}
    return out


def surrogate(key: bytes, kind: str, value: str, draw: int = 0) -> str:
    """The surrogate of an entity in its plain spelling; ``draw`` counts earlier ones that collided."""
    below = _numbers(key, kind, value, str(draw))
    if kind == "secret" or kind == "surname" or kind.startswith("given"):
        value += "".join(filter(str.isalnum, value))[-1:] * (draw // 4)  # there are few short ones
    if kind.startswith("given"):
        parts = [_other_names(key).get((kind, part)) for part in value.split("-")]
        if all(parts) and not draw:
            return "-".join(parts)
    if (kind == "surname" or kind.startswith("given")) and unicodedata.name(value[0], "").startswith("LATIN"):
        part = lambda options: options[below(len(options))]
        ending = {"given_f": "a", "given_m": "o"}.get(kind) or part(_VOWELS) + part(_ENDINGS)
        return "".join(part(_ONSETS) + part(_VOWELS) for _ in range(2 + draw // 4)) + part(_ONSETS) + ending
    if kind == "ip":
        return ".".join(str(1 + below(254)) for _ in range(4))
    if kind == "email":
        return "".join(_like(c, below) for c in value.partition("@")[0]) + f"@mail{below(1000)}.example." + ("com", "net", "org")[below(3)]
    if kind == "secret" and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value):
        return "".join(("0123456789abcdef" if value.islower() or value.isdecimal() else "0123456789ABCDEF")[below(16)] for _ in value)
    out = "".join(_like(c, below) for c in value)
    if kind == "card" and _luhn(value) == 0:
        out = next(out[:-1] + str(d) for d in range(10) if _luhn(out[:-1] + str(d)) == 0)
    if kind == "phone" and value[0] == "0":
        out = (prefix := re.match("00?", value)[0]) + out[len(prefix) :]  # the prefix of national and foreign numbers
    return value[:2] + out[2:] if kind == "iban" else out


def _spelled(plain: str, original: str, kind: str) -> str:
    """``plain`` with the separators and case of ``original``; the country code of a phone number stays."""
    if kind in ("phone", "card", "ssn", "iban"):
        digits = iter(plain)
        out = "".join(next(digits) if c.isalnum() else c for c in original)
        code = re.match(r"\+\d{1,3}(?=[ .(-])", original)
        return (code[0] if code else "") + out[code.end() if code else 0 :]
    if kind == "surname" or kind.startswith("given"):
        return plain.upper() if len(original) > 1 and original.isupper() else "-".join(p[:1].upper() + p[1:] for p in plain.split("-"))
    return plain.upper() if kind == "email" and original.isupper() else plain


def _normal(kind: str, shown: str) -> str:
    """What distinguishes two surrogates of a kind."""
    return re.sub(r"\D", "", shown) if kind in ("phone", "card", "ssn") else shown.casefold()


def replace_entities(text: str, key: bytes, draws: dict[tuple[str, str], int]) -> tuple[str, int]:
    """``text`` with every entity replaced, and their number; ``draws`` has the entities that drew again."""
    out, at, n = [], 0, 0
    for start, end, kind, value in find_entities(text):
        plain = surrogate(key, kind, value, draws.get((kind, value), 0))
        out += [text[at:start], _spelled(plain, text[start:end], kind)]
        at, n = end, n + 1
    return "".join(out) + text[at:], n


def redraws(mentions: DataFrame, key: bytes) -> DataFrame:
    """``(kind, value, draw)`` of the entities in ``mentions`` (``kind``, ``value``, ``shown``) that must draw again.

    Of the entities with one surrogate the smallest keeps it. None may have a surrogate that is
    itself an entity of the corpus. Listed given names are exempt: their surrogates differ anyway, and
    are names of other people.
    """

    @F.pandas_udf("string")
    def drawn(kind, value, shown, draw):
        import pandas as pd

        return pd.Series([_normal(k, _spelled(surrogate(key, k, v, d), s, k)) for k, v, s, d in zip(kind, value, shown, draw, strict=True)], dtype=object)

    listed = F.col("kind").like("given%") & F.col("value").isin([n.casefold() for n in _GENDER])
    entities = stage(mentions.filter(~listed).groupBy("kind", "value").agg(F.min("shown").alias("shown")), "entities")
    own = entities.select(F.col("kind").alias("k"), F.col("value").alias("v"))
    draws = entities.withColumn("draw", F.lit(0))
    moved = None
    for _ in range(_MAX_DRAWS):
        now = stage(draws.withColumn("surrogate", drawn("kind", "value", "shown", "draw")), "surrogates")
        first = now.groupBy(F.col("kind").alias("k"), F.col("surrogate").alias("s")).agg(F.min("value").alias("first"), F.count("*").alias("n"))
        shared = now.join(first.filter("n > 1"), (F.col("kind") == F.col("k")) & (F.col("surrogate") == F.col("s")) & (F.col("value") != F.col("first")), "left_semi")
        real = now.join(own, (F.col("kind") == F.col("k")) & (F.col("surrogate") == F.col("v")), "left_semi")
        moved = stage(shared.union(real).select(F.col("kind").alias("k"), F.col("value").alias("v")).distinct(), "surrogates")
        if moved.isEmpty():
            return now.filter("draw > 0").select("kind", "value", "draw")
        again = now.join(moved.withColumn("again", F.lit(1)), (F.col("kind") == F.col("k")) & (F.col("value") == F.col("v")), "left")
        draws = again.select("kind", "value", "shown", (F.col("draw") + F.coalesce("again", F.lit(0))).alias("draw"))
    raise ValueError(f"entities still share surrogates after {_MAX_DRAWS} draws")


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced``; other columns stay.

    ``key`` is secret: with it, and only then, the surrogates can be drawn again. A null text stays
    null, a text without entities stays as it is. Repeated rows and equal texts get equal results.
    A null ``doc_id`` counts as one id.
    """

    def mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {(i, kind, value, text[a:b]) for i, text in zip(*map(pa.Array.to_pylist, batch.columns), strict=True) if text for a, b, kind, value in find_entities(text)}
            columns = list(zip(*sorted(rows, key=str), strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), *[pa.string()] * 3), strict=True)], names=["id", "kind", "value", "shown"])

    own = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    found = stage(own.mapInArrow(mentions, "id long, kind string, value string, shown string"), "mentions")
    again = redraws(found, key).select(F.col("kind").alias("k"), F.col("value").alias("v"), "draw")
    # few rows, so that Spark sends them to the documents; if they are many it sorts both sides
    by_doc = stage(found.join(again, (F.col("kind") == F.col("k")) & (F.col("value") == F.col("v"))).groupBy(F.col("id").alias("of"))
                   .agg(F.collect_set(F.struct("kind", "value", "draw")).alias("drawn")), "redraws")

    @F.pandas_udf("struct<text string, n int>")
    def replaced(text, draws):
        import pandas as pd

        rows = [(None, 0) if t is None else replace_entities(t, key, {} if d is None else {(x["kind"], x["value"]): x["draw"] for x in d}) for t, d in zip(text, draws, strict=True)]
        return pd.DataFrame(rows, columns=["text", "n"])

    own_id, draws, new = free_names(docs, "id", "draws", "new")
    by_doc = by_doc.select(F.col("of").alias(own_id), F.col("drawn").alias(draws))
    joined = docs.join(by_doc, F.col("doc_id").cast("long").eqNullSafe(F.col(own_id)), "left").withColumn(new, replaced(F.col("text").cast("string"), draws))
    keep = [F.col(f"{new}.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "n_replaced"]
    return joined.select(*keep, F.col(f"{new}.n").alias("n_replaced"))
