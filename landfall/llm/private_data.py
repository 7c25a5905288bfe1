"""Replaces personal data and secrets in texts with surrogates of the same kind.

A surrogate comes from a keyed permutation of all values that its original's format allows: digits
stay digits, letters stay letters of their script, vowels and consonants of surnames keep their places,
given names map to names of the same gender and script. A permutation gives different originals
different surrogates and one original the same surrogate in every document, on every machine, without
a table of what was seen. Each one is a single cycle, so nothing maps to itself. Time grows with a text's
length only, whatever it holds: matches start where a run of their characters starts, and long values are
replaced block by block.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import secrets
from bisect import bisect
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.arrow_text import schema_with

KEY_SETTING = "spark.landfall.surrogateKey"

# Given names by which people are found. Names that are common words or places are left to titles and context.
_KNOWN_GIVEN = frozenset(
    """
    Anna Maria Laura Emma Julia Sarah Elena Sofia Claire Camille Lucia Carmen Marie Sophie Alice Emily Olivia Charlotte Hannah Lena Katharina
    Ingrid Isabel Teresa Patricia Linda Susan Karen Nancy Jennifer
    John James Robert Michael William David Thomas Daniel Peter Paul Hans Karl Stefan Lukas Felix Pierre Louis Antoine Carlos Miguel Jorge Pedro
    Diego Pablo Andreas Martin Simon George Edward Richard
    Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Юлия
    Иван Александр Сергей Дмитрий Алексей Андрей Михаил Николай Владимир Павел
    Aaron Abdul Abdullah Abigail Abraham Ada Adam Adele Aditya Adrian Adriana Agnes Agnieszka Ahmed Ahmet Aidan Aisha Akira Alain Alan Albert
    Alberto Alejandra Alejandro Aleksandra Alessandro Alessia Alex Alexander Alexandra Alexandre Alexis Alfred Alfredo Ali Alicia Alison
    Allison Alvaro Amanda Amelia Amina Amir Amit Amy Ana Anastasia Anders Andrea Andreea Andrei Andrew Andrzej Angela Angelina Anil Anita
    Anja Anjali Anke Ann Anne Annette Annie Antonia Antonio Anton Anthony Arjun Arnold Arthur Arturo Asha Ashley Astrid Audrey Aurélie Ayesha
    Ayşe Barbara Barry Beatrice Beatriz Ben Benjamin Benoît Bernard Bernd Beth Bethany Betty Beverly Birgit Björn Bogdan Brandon Brenda Brian
    Brigitte Bruce Bruno Bryan Caitlin Cameron Camila Carl Carla Carlo Carol Carolina Caroline Carolyn Catalina Catherine Cathy Cecilia Cédric
    Céline Cesar Chantal Charles Chen Cheryl Chiara Chloe Chloé Chris Christian Christina Christine Christoph Christophe Christopher Cindy
    Clara Claudia Claudio Colin Connor Craig Cristina Crystal Cynthia Damien Dan Daniela Danielle Darren Dave Deborah Debra Deepak Denis
    Dennis Derek Diana Diane Dieter Dimitri Dmitry Dolores Dominik Dominique Donald Donna Doris Dorothy Douglas Dylan Edgar Eduardo Edwin
    Eileen Elaine Eleanor Eleni Elias Elif Elisa Elisabeth Élise Elizabeth Ella Ellen Émilie Emilio Emine Emmanuel Emre Enrique Eric Erik Erika
    Ernesto Esteban Esther Ethan Eugene Eva Evelyn Fabian Fatima Fatma Federico Felipe Fernanda Fernando Fiona Florian Frances Francesca
    Francesco Francisco Franck François Françoise Frank Franz Fred Frederick Frédéric Friedrich Gabriel Gabriela Gareth Gary Geoffrey Gerald
    Gerard Gerhard Gianluca Gilbert Giorgio Giovanni Giulia Giuseppe Gloria Gonzalo Gordon Graham Greg Gregory Guido Guillaume Guillermo
    Günter Gustavo Hamza Hanna Hannes Harald Harold Harry Hasan Hassan Heather Heidi Heike Heinrich Heinz Helen Helena Helga Hélène Helmut
    Henri Henrik Henry Herbert Hiroshi Holger Howard Hugo Hussein Ian Ibrahim Ignacio Igor Ilse Inès Inga Ingo Irene Irina Isaac Isabella
    Isabelle Ivan Ivana Jack Jacob Jacqueline Jacques Jakob Jakub James Jamie Jan Jane Janet Janice Jason Javier Jean Jeff Jeffrey Jenny Jens
    Jeremy Jérôme Jessica Jesús Jill Jim Joachim Joan Joana Joanna Joanne Joao João Joaquín Jochen Joe Joel Johan Johann Johannes Johanna
    Jonas Jonathan José Josef Joseph Josephine Joshua Joyce Juan Juana Judith Judy Jules Julian Juliana Julie Julien Juliette Julio Jürgen
    Justin Kai Karim Karin Karina Karl-Heinz Karolina Katarzyna Kate Katherine Kathleen Kathryn Katie Katja Katrin Kavita Keith Kelly Ken Kenji
    Kenneth Kerstin Kevin Khalid Kimberly Kiran Klaus Krishna Kristen Kristina Krzysztof Kumar Kurt Kyle Larry Lars Laurent Lauren Laurence
    Lea Léa Leila Leo Leon Leonardo Leslie Li Liam Lisa Lorenzo Lorraine Louise Luca Lucas Lucie Lucy Luis Luisa Luiz Łukasz Lydia Lynn
    Maciej Madison Magdalena Mahmoud Malik Manfred Manish Manon Manuel Manuela Marc Marcel Marcello Marco Marcos Marcus Margaret Margarita
    Maria-José Marina Mario Marion Marilyn Marisol Mark Markus Marta Martha Martina Martine Mary Massimo Mateo Mateusz Mathieu Mats Matteo
    Matthew Matthias Maureen Maurice Max Maximilian Megan Mehmet Mei Melanie Melissa Mercedes Michał Michel Michele Michelle Miguel-Ángel Mike
    Mikhail Milan Minh Miriam Mohamed Mohammad Mohammed Monica Monika Monique Muhammad Mustafa Nadia Naomi Natalia Natalie Natasha Nathan
    Nathalie Neha Neil Nicholas Nick Nicola Nicolas Nicole Nikhil Niklas Nikolai Nina Noah Noémie Nora Norma Norman Nuria Olaf Oleg Olga Oliver
    Olivier Omar Oscar Oskar Otto Pamela Paola Paolo Pascal Patrice Patrick Paula Paulina Pauline Paulo Pawel Paweł Peggy Penelope Petra
    Philip Philipp Philippe Phillip Phyllis Pilar Piotr Priya Rachel Rafael Raj Rajesh Ralph Ramón Raúl Raymond Rebecca Regina Reinhard Renate
    René Ricardo Rita Robin Roberto Rodrigo Roger Rohan Roland Rolf Roman Ronald Rosa Rosemary Roy Ruben Rudolf Russell Ruth Ryan Sabine Sabrina
    Said Salma Sam Samantha Samir Samuel Sandra Sanjay Santiago Sara Scott Sean Sebastian Sébastien Serge Sergei Sergio Sharon Shirley Silvia
    Simone Sneha Sofie Sonia Sophia Stanislav Stefanie Stephan Stéphane Stephanie Stephen Steve Steven Stuart Sunil Sunita Susana Susanne Suzanne
    Sven Svetlana Sylvia Sylvie Takashi Tamara Tania Tanja Tatiana Terry Theo Theodore Theresa Thierry Thorsten Tim Timothy Tina Tobias Todd Tom
    Tomás Tomasz Tony Tracy Ulrich Ulrike Umar Ursula Uwe Valentina Valérie Vanessa Vera Verónica Veronica Vicente Vijay Vikram Vincent Viktor
    Virginie Vivian Vladimir Walter Wanda Wayne Wei Wendy Werner Wilhelm Wolfgang Xavier Yan Yasmin Yolanda Youssef Yuki Yusuf Yves Yvonne
    Zachary Zainab Zeynep Zoe Zoé
    Агата Алина Алиса Алла Анастасия Анатолий Ангелина Антон Антонина Аркадий Арсений Артем Артём Богдан Борис Вадим Валентин Валентина Валерий
    Валерия Варвара Василий Вероника Виктор Виктория Виталий Владислав Всеволод Вячеслав Галина Геннадий Георгий Глеб Григорий Данил Даниил Дарья
    Денис Диана Евгений Евгения Егор Елизавета Захар Зинаида Зоя Игорь Илья Инна Кирилл Кристина Ксения Лариса Леонид Лидия Людмила Макар
    Максим Маргарита Марина Матвей Надежда Никита Нина Оксана Олег Павел Петр Пётр Полина Раиса Римма Роман Руслан Семен Семён Софья Станислав
    Степан Тамара Тарас Тимофей Тимур Ульяна Федор Фёдор Эдуард Эльвира Юрий Яна Ярослав
    """.split()
)

# Most of these names tell the gender by their last letter: a or я is female. These do not.
_FEMALE = frozenset(
    """
    Abigail Adele Agnes Alice Alison Allison Amy Anjali Anke Ann Anne Annette Annie Ashley Astrid Audrey Aurélie Ayşe Beatrice Beatriz Beth
    Bethany Betty Beverly Birgit Brigitte Caitlin Camille Carmen Carol Caroline Carolyn Catherine Cathy Céline Chantal Charlotte Cheryl Chloe
    Chloé Christine Cindy Claire Crystal Danielle Deborah Diane Dolores Doris Dorothy Eileen Elaine Eleanor Eleni Elif Elisabeth Élise Elizabeth
    Ellen Émilie Emily Emine Esther Evelyn Frances Françoise Hannah Heather Heidi Heike Helen Hélène Ilse Inès Ingrid Irene Isabel Isabelle
    Jacqueline Jane Janet Janice Jennifer Jenny Jill Joan Joanne Josephine Joyce Judith Judy Julie Juliette Karen Karin Kate Katherine Kathleen
    Kathryn Katie Katrin Kelly Kerstin Kimberly Kristen Lauren Laurence Leslie Lorraine Louise Lucie Lucy Lynn Madison Manon Margaret
    Maria-José Marie Marilyn Marion Marisol Martine Mary Maureen Megan Mei Melanie Mercedes Michelle Miriam Monique Nancy Naomi Natalie
    Nathalie Nicole Noémie Pauline Peggy Penelope Phyllis Pilar Rachel Renate Rosemary Ruth Sabine Sarah Sharon Shirley Simone Sofie Sophie
    Stefanie Stephanie Susan Susanne Suzanne Sylvie Tracy Ulrike Valérie Virginie Vivian Wendy Yasmin Yvonne Zainab Zeynep Zoe Zoé
    """.split()
)
_MALE = frozenset("Aditya Akira Andrea Hamza Joshua Krishna Luca Mustafa Nicola Илья Никита".split())


def _name_group(name: str) -> str:
    """Script and gender of a known given name."""
    female = name in _FEMALE or name[-1] in "aая" and name not in _MALE
    return ("cyrillic" if name[0] >= "Ѐ" else "latin") + (" female" if female else " male")


# Given names by script and gender that stand in for each other.
GIVEN_NAMES = {
    group: sorted(n for n in _KNOWN_GIVEN if _name_group(n) == group)
    for group in ("latin female", "latin male", "cyrillic female", "cyrillic male")
}

# Characters that may stand in for each other.
_PLAIN = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюяё")
_SPOKEN = ("aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäãèéêëìíîïòóôöõùúûü", "çñß", "аеиоуыэюяё", "бвгджзйклмнпрстфхцчшщъь")
_HEX = ("0123456789abcdef",)
_BLOCK = 256

_EMAIL = re.compile(r"(?<![\w.+%-])[\w.+%-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}")
_IP = re.compile(r"(?<!\d)\d++(?:\.\d++){3,}")
_IPV6 = re.compile(r"(?<![\w:.])(?:[0-9a-fA-F]{1,4}:){1,7}(?::|[0-9a-fA-F]{1,4})(?::?[0-9a-fA-F]{1,4}){0,7}(?![\w:])")
_IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
_SOCIAL = re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")
_PHONE = re.compile(r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\d)")
_CARD = re.compile(r"(?<![\w.])\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?!\d)")
_SECRET = re.compile(
    r"""(?:secret|passw(?:or)?d|passphrase|pwd|token|credential|(?:[_.-]|api|access|private|master|auth|signing|encryption)key"""
    r"""|(?<![^\W_])key(?=[\w.-]{0,99}["']?\s*=))[\w.-]{0,99}["'\]]{0,9}\s*[=:]{1,3}>?\s*(?:"([^"\n]{4,})"|'([^'\n]{4,})'|["']?([^\s"']{6,}))""",
    re.I,
)
"""A name that tells of a secret, and its value up to the closing quote or white space."""
_ACCESS_KEY = re.compile(r"AKIA([0-9A-Z]{16})(?!\w)")
_UPPER = "A-ZÀ-ÖØ-ÞĀĂĄĆČĎĐĒĘĚĞĢĪİĶŁĻŃŅŇŌŐŒŘŚŞŠŢŤŪŮŰŹŻŽА-ЯЁ"
_NAME = rf"[{_UPPER}][^\W\d_]+(?:-[{_UPPER}][^\W\d_]+)*"
_SURNAME = rf"(?:[OD]['’])?{_NAME}"
_GAP = r"(?:[ \xa0]|\n)"
_BETWEEN = rf"(?:{_GAP}[{_UPPER}]\.)*{_GAP}(?:(?:van|von|de|der|den|del|della|di|da|dos|du|la|le|bin|ben|al|el|ter|zu){_GAP})*"
"""Initials and particles between a given name and a surname."""
_FULL_NAME = re.compile(rf"(?<!\w)({_NAME})(?=({_BETWEEN})({_SURNAME})(?!\w))")
_INTRODUCED = re.compile(
    r"(?<!\w)(?:(?:Mr|Mrs|Ms|Mx|Dr|Prof|Sr|Sra|Mme|Mlle)\b\.?|Miss|Professor|Doctor|Herrn?|Frau|Señora?|Monsieur|Madame|Господин|Госпожа|господин|госпожа|г-н|г-жа"
    r"|[Mm]y name is|I am called|[Ss]igned by|[Rr]egards,|[Ss]incerely,|[Mm]e llamo|[Mm]i nombre es|[Jj]e m['’]appelle|[Ii]ch heiße|[Mm]ein Name ist|[Мм]еня зовут)"
    rf"\s+(?:({_NAME})({_BETWEEN}))?({_SURNAME})(?!\w)"
)
"""A title or an introduction, and the name after it."""


def _permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of ``range(size)``: Feistel rounds, repeated while the result is too large."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in reversed(range(6)) if back else range(6):
            if back:
                left, right = right, left
            seed = (right.to_bytes(half // 8 + 1, "big"), bytes([turn]))
            left ^= int.from_bytes(hashlib.shake_128(key + b"".join(seed)).digest(half // 8 + 1), "big") & mask
            if not back:
                left, right = right, left
        value = left << half | right
        if value < size:
            return value


def _next_in_cycle(value: int, size: int, key: bytes) -> int:
    """One step in a keyed cycle through all of ``range(size)``."""
    return _permute((_permute(value, size, key) + 1) % size, size, key, back=True)


def disguise(text: str, key: bytes, alphabets: tuple[str, ...] = _PLAIN) -> str:
    """Text of the same format: each character becomes one of its alphabet, in its case.

    The result depends on the text without regard to case, so it is the same for ``A@B.com`` and
    ``a@b.com`` but for the case. Each block of a long text also depends on all blocks before it.
    """
    if len(text) > _BLOCK:
        before, out = hashlib.sha256(key), []
        for start in range(0, len(text), _BLOCK):
            block = text[start : start + _BLOCK]
            out.append(disguise(block, before.digest(), alphabets))
            before.update(block.lower().encode())
        return "".join(out)
    places = [next((a for a in alphabets if c.lower() in a), c) for c in text]
    value, size = 0, 1
    for char, alphabet in zip(text, places, strict=True):
        if len(alphabet) > 1:
            value, size = value * len(alphabet) + alphabet.index(char.lower()), size * len(alphabet)
    if size == 1:
        return text
    shape = "".join("%d," % alphabets.index(a) if len(a) > 1 else a for a in places)
    value = _next_in_cycle(value, size, key + shape.encode())
    out = []
    for char, alphabet in zip(reversed(text), reversed(places), strict=True):
        if len(alphabet) > 1:
            value, at = divmod(value, len(alphabet))
            out.append(alphabet[at].upper() if char.isupper() else alphabet[at])
        else:
            out.append(char)
    return "".join(reversed(out))


def _email(found: re.Match, key: bytes) -> str:
    name, _, ending = found[0].rpartition(".")
    lead = re.match(r"[^A-Za-z0-9]*", name)[0]
    return f"{lead}{disguise(name[len(lead) :], key + b'email')}.{ending}"


def _address(found: re.Match, key: bytes) -> str:
    try:
        address = int(ipaddress.IPv4Address(found[0]))
    except ValueError:
        return found[0]
    return str(ipaddress.IPv4Address(_next_in_cycle(address, 1 << 32, key + b"ip")))


def _address_v6(found: re.Match, key: bytes) -> str:
    """Another address; what has fewer than three numbers is more likely a name in a program."""
    if len(re.findall("[0-9a-fA-F]+", found[0])) < 3:
        return found[0]
    try:
        address = int(ipaddress.IPv6Address(found[0]))
    except ValueError:
        return found[0]
    return str(ipaddress.IPv6Address(_next_in_cycle(address, 1 << 128, key + b"ip")))


def _remainder(account: str) -> int:
    """An account number's value for its check digits; 1 for a valid one."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _account(found: re.Match, key: bytes) -> str:
    """Another account of the same country with valid check digits."""
    number = found[0].replace(" ", "")
    if _remainder(number) != 1:
        return found[0]
    fresh = number[:2] + "00" + disguise(number[4:], key + b"account" + number[:2].encode())
    fresh = iter(f"{fresh[:2]}{98 - _remainder(fresh):02d}{fresh[4:]}")
    return "".join(c if c == " " else next(fresh) for c in found[0])


def _digits(found: re.Match, key: bytes) -> str:
    """New digits in the same layout; a country code stays."""
    code = re.match(r"\+\d{1,3}(?=[ .(-])|", found[0])[0]
    number = "".join(filter(str.isdigit, found[0][len(code) :]))
    fresh = iter(disguise(number, key + b"number" + code.encode()))
    return code + "".join(next(fresh) if c.isdigit() else c for c in found[0][len(code) :])


def _secret(found: re.Match, key: bytes) -> str:
    """A new value after the name of a secret; hexadecimal stays so."""
    at = found.start(found.lastindex) - found.start()
    value = found[found.lastindex].rstrip(",;.)]}")
    if _EMAIL.fullmatch(value):
        return found[0]
    is_hex = re.fullmatch(r"[0-9a-f]{16,}|[0-9A-F]{16,}", value)
    fresh = disguise(value, key + b"secret", _HEX if is_hex else _PLAIN)
    return found[0][:at] + (fresh.upper() if is_hex and value.isupper() else fresh) + found[0][at + len(value) :]


def _access_key(found: re.Match, key: bytes) -> str:
    return "AKIA" + disguise(found[1], key + b"secret")


def _given_name(name: str, key: bytes) -> str:
    """A name of the same script and gender, or of the same letters' kinds where those are not known."""
    known = name if name in _KNOWN_GIVEN else name.title()
    if known not in _KNOWN_GIVEN:
        fresh = disguise(name, key + b"given", _SPOKEN)
        while fresh.title() in _KNOWN_GIVEN:  # a known name's surrogate may look like this
            fresh = disguise(fresh, key + b"given", _SPOKEN)
        return fresh
    group = _name_group(known)
    names = GIVEN_NAMES[group]
    fresh = names[_next_in_cycle(names.index(known), len(names), key + group.encode())]
    return fresh if name == known else fresh.upper()


def _people(text: str, key: bytes) -> list[tuple[int, int, str]]:
    """Start, end and surrogate of each name of a person.

    People are found by a known given name before another name, by a title and by how they are introduced.
    Where a text has someone's name, each part of it is replaced alone too, so that it still means the same person.
    """
    surnames: dict[str, str] = {}
    given: dict[str, str] = {}
    spans = []
    introduced = [m for m in _INTRODUCED.finditer(text)]
    known = [m for m in _FULL_NAME.finditer(text) if m[1] in _KNOWN_GIVEN or m[1].isupper() and m[1].title() in _KNOWN_GIVEN]
    for found in sorted([*introduced, *known], key=lambda m: m.start(1) if m[1] else m.start(3)):
        start, end = found.start(1) if found[1] else found.start(3), found.end(3)
        if spans and start < spans[-1][1]:
            continue
        surnames[found[3]] = fresh = disguise(found[3], key + b"surname", _SPOKEN)
        if found[1]:
            given[found[1]] = first = _given_name(found[1], key)
            fresh = first + found[2] + fresh
        spans.append((start, end, fresh))
    if not spans:
        return []
    parts = given | surnames
    whole = {start: (end, fresh) for start, end, fresh in spans}
    alone, at = [], 0
    for word in re.finditer(rf"(?<!\w){_SURNAME}(?!\w)", text):
        if word.start() in whole:
            at = whole[word.start()][0]
        elif word.start() >= at and word[0] in parts:
            alone.append((word.start(), word.end(), parts[word[0]]))
    return spans + alone


# Kind, pattern, what every match holds (quick to look for), and how a match is replaced; in order of precedence.
_DIGIT = re.compile(r"\d")
_KINDS: tuple[tuple[str, re.Pattern, str, Callable[[re.Match, bytes], str]], ...] = (
    ("secret", _SECRET, "", _secret),
    ("email", _EMAIL, "@", _email),
    ("secret", _ACCESS_KEY, "AKIA", _access_key),
    ("ip", _IP, "digit", _address),
    ("ip", _IPV6, ":", _address_v6),
    ("account", _IBAN, "digit", _account),
    ("social", _SOCIAL, "digit", _digits),
    ("card", _CARD, "digit", _digits),
    ("phone", _PHONE, "digit", _digits),
)


def find_and_replace(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with surrogates, and how many of each kind were put in.

    All kinds are found in the original; where two overlap the first kind in ``_KINDS`` wins, and people come last.
    """
    taken: list[tuple[int, int, str, str]] = []  # in order of place, none overlapping another

    def take(start: int, end: int, kind: str, fresh: str) -> None:
        taken.insert(bisect(taken, (start, end)), (start, end, kind, fresh))

    def is_free(start: int, end: int) -> bool:
        after = bisect(taken, (start, end))
        return (after == 0 or taken[after - 1][1] <= start) and (after == len(taken) or end <= taken[after][0])

    digits = _DIGIT.search(text)
    for kind, pattern, needs, replace in _KINDS:
        if not digits if needs == "digit" else needs not in text:
            continue
        for found in pattern.finditer(text):
            if is_free(found.start(), found.end()):
                fresh = replace(found, key)
                if fresh != found[0]:
                    take(found.start(), found.end(), kind, fresh)
    for begin, stop, fresh in _people(text, key):
        if is_free(begin, stop):
            take(begin, stop, "person", fresh)
    if not taken:
        return text, {}
    out, at, counts = [], 0, {}
    for start, end, kind, fresh in taken:
        out += [text[at:start], fresh]
        at = end
        counts[kind] = counts.get(kind, 0) + 1
    return "".join([*out, text[at:]]), counts


def surrogate_key(spark: SparkSession) -> bytes:
    """The key that the session's setting ``spark.landfall.surrogateKey`` gives, or a new random one.

    Who knows the key can turn surrogates back, so it is neither written down nor logged here.
    """
    given = spark.conf.get(KEY_SETTING, None)
    return given.encode() if given else secrets.token_bytes(32)


def replace_private_data(documents: DataFrame, key: bytes | None = None) -> DataFrame:
    """``documents`` with surrogates in ``text``, and ``replaced``: how many of each kind.

    All rows and the other columns stay as they are; an input column ``replaced`` is overwritten. A null
    text stays null and has an empty map. The same key gives the same surrogates in every run; without one
    it is that of :func:`surrogate_key`.
    """
    key = key or surrogate_key(documents.sparkSession)
    plain = documents.drop("replaced")
    names = plain.columns
    place = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, {}) if t is None else find_and_replace(t, key) for t in batch.column(place).to_pylist()]
            columns = [*batch.columns, pa.array([list(c.items()) for _, c in done], pa.map_(pa.string(), pa.int32()))]
            columns[place] = pa.array([t for t, _ in done], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "replaced"])

    return plain.mapInArrow(run, schema_with(plain, "replaced map<string,int>"))


def documents_with_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data and secrets replaced."""
    return replace_private_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
