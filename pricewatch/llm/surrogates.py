"""Personal data replaced by surrogates of the same kind and form.

A surrogate depends on a secret key and on the entity, so the same person,
number or address gets the same surrogate everywhere. No entity stays as it is,
and no two share a surrogate. Listed given names are exchanged among those of the same gender
and script. All other surrogates are made up, and none is an entity found in the collection.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm import names
from pricewatch.llm.frames import stored
from pricewatch.llm.names import GIVEN_NAMES

# Syllables of made-up surnames.
SURNAMES = {
    "latin": ("Al Bar Cor Dal Fer Gar Hol Kel Lan Mor Nor Pal Ros Sal Tor Wel", "den ford gan holt ler man nes ric ström sen ton vak wald well zano zer"),
    "cyrillic": ("Бел Вор Гор Дан Зим Кал Лан Мор", "анов евский енко илин оров отин унов ычев"),
    "greek": ("Αλεξ Γεωργ Δημ Καρ Λαμπ Μαρ Παπ Στεφ", "άκης άκος άτος έλης ίδης ίνος όπουλος ούδης"),
}
# Titles after which one or two capitalised words are a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()


# What follows or follows on a name in the name of a place: the states, and words for places.
PLACES = """Alabama Alaska Arizona Arkansas California Colorado Connecticut Delaware Florida Georgia Hawaii Idaho Illinois Indiana
    Iowa Kansas Kentucky Louisiana Maine Maryland Massachusetts Michigan Minnesota Mississippi Missouri Montana Nebraska
    Nevada Ohio Oklahoma Oregon Pennsylvania Tennessee Texas Utah Vermont Washington Wisconsin Wyoming
    River Beach Lake County City Street Avenue Road Park Valley Island Bay Hill Airport University""".split()
# Non-characters, which no text is meant to hold, around each entity found.
OPEN, CLOSE = "\ufdd0", "\ufdd1"


def _one_of(words: Iterable[str]) -> str:
    """A pattern for any of the words, letter by letter, so that a long list costs little."""
    rest = {}
    for word in words:
        rest.setdefault(word[:1], set()).add(word[1:])
    ends = rest.pop("", None) is not None
    branches = "|".join(letter.replace("'", "['’]") + _one_of(rest[letter]) for letter in sorted(rest))
    return f"(?:{branches})" + "?" * ends if branches else ""


def _given_names() -> dict[str, list[str]]:
    """The listed given names by kind, each under the first kind that has it."""
    seen: set[str] = set()
    kinds = {}
    for kind, listed in GIVEN_NAMES.items():
        kinds[kind] = [n for n in dict.fromkeys(listed.split()) if n not in seen]
        seen.update(kinds[kind])
    return kinds


GIVEN = _given_names()
_GIVEN = _one_of(spelling for listed in GIVEN.values() for n in listed for spelling in (n, n.upper()))
# A capitalised word, also a double name, but without an 's at its end.
_NAME = r"\p{Lu}(?:\p{L}+|(?=['’]))(?:['’-]\p{L}{2,})*"
_INITIAL = r"(?:\p{Lu}\.? )?"
_PLACE = rf"(?:{'|'.join(PLACES)})(?!\p{{L}})"
#: Parts of names: a listed given name before a further name, what follows one or a title, and listed surnames.
NAME = "|".join((
    rf"(?=\p{{Lu}})(?<!\p{{L}}){_GIVEN}(?= {_INITIAL}{_NAME})(?! {_PLACE})",
    rf"(?=\p{{Lu}})(?<= )(?<=(?<!\p{{L}})(?:{_GIVEN} |(?:{'|'.join(TITLES)})\.? (?:\p{{Lu}}[\p{{L}}'’-]{{1,30}} )?){_INITIAL})(?!{_PLACE}){_NAME}",
    rf"(?=\p{{Lu}})(?<!\p{{L}}){_one_of(names.SURNAMES.split())}(?!\p{{L}}|,? {_PLACE})",
))
#: Every kind of entity; a match is one entity. Names are matched part by part.
ENTITY = "|".join((
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63})+",  # mail address
    r"(?<![\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?![\p{N}]|\.\d)",  # network address
    # Telephone, card and account numbers; a date, alone or before a time, is none, nor is a book's number.
    r"(?<![\p{L}\p{N}])(?<!ISBN[\d :-]{0,20})(?!\d{4}-\d\d-\d\d(?!\d|-))\+?\(?\d(?:[ ()/.-]{0,2}\d){8,18}(?![\p{L}\p{N}])",
    r"(?<![\p{L}\p{N}])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}])",  # social security number
    r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",  # bank account
    r"(?<![\p{L}\p{N}])(?=[0-9A-Za-z_]*\d)(?=[0-9A-Za-z_]*[A-Za-z])[0-9A-Za-z_]{24,}(?![\p{L}\p{N}])",  # access token
    NAME,
))


def _kind(entity: Column) -> Column:
    given = F.coalesce(*(F.when(entity.isin(listed), f"given {kind}") for kind, listed in GIVEN.items()))
    return (F.when(entity.contains("@"), "mail").when(entity.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), "network")
            .when(entity.rlike(r"\d"), "code").when(given.isNotNull(), given)
            .when(entity.rlike(r"\p{IsCyrillic}"), "surname cyrillic").when(entity.rlike(r"\p{IsGreek}"), "surname greek").otherwise("surname latin"))


def _picked(words: str, stream: Column, at: int | Column) -> Column:
    """A word chosen by three hexadecimal digits of ``stream``."""
    words = words.split()
    number = F.conv(F.substring(stream, at, 3), 16, 10).cast("int")
    return F.element_at(F.split(F.lit(" ".join(words)), " "), number % len(words) + 1)


def _capitalised(entity: Column) -> Column:
    """A name in capitals as it is usually written; anything else as it is."""
    in_capitals = ~entity.rlike(r"[\d@]") & (entity == F.upper(entity)) & (F.length(entity) > 1)
    return F.when(in_capitals, F.initcap(F.lower(entity))).otherwise(entity)


def _normal(entity: Column, kind: Column) -> Column:
    """One spelling for each entity, whatever its case and separators."""
    return (F.when(kind == "code", F.lower(F.regexp_replace(entity, r"[^\p{L}\p{N}]", "")))
            .when(kind == "mail", F.lower(entity)).otherwise(entity))


def _spelled(surrogate: Column, original: Column, kind: Column) -> Column:
    """The surrogate in the form of ``original``: its separators, if it is a number, and its capitals."""
    symbols = F.aggregate(
        F.split(original, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")),
        lambda done, c: F.when(c.rlike(r"[\p{L}\p{N}]"), F.struct(
            F.concat(done["text"], F.when(c.rlike(r"\p{Lu}"), F.upper(F.substring(surrogate, done["at"], 1)))
                     .otherwise(F.substring(surrogate, done["at"], 1))).alias("text"), (done["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["at"].alias("at"))), lambda done: done["text"])
    return (F.when(kind == "code", symbols)
            .when((original == F.upper(original)) & (F.length(original) > 1), F.upper(surrogate)).otherwise(surrogate))


def _replaced_symbols(text: Column, stream: Column) -> Column:
    """Each digit becomes a digit, each letter a letter (a to f stay among themselves); others stay."""
    hexadecimal = text.rlike("^[0-9a-f]+$")

    def symbol(c: Column, i: Column) -> Column:
        number = F.conv(F.substring(stream, i * 2 % 126 + 1, 2), 16, 10).cast("int")
        letters = F.when(hexadecimal, 6).otherwise(26)
        return (F.when(c.rlike("[0-9]"), (number % 10).cast("string"))
                .when(c.rlike(r"\p{L}"), F.chr(number % letters + ord("a"))).otherwise(c))

    return F.array_join(F.transform(F.split(text, ""), symbol), "")


def _surrogate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    """The surrogate of a normalised entity; each attempt gives another."""
    seed = F.concat_ws("\0", F.lit(key), kind, entity, F.lit(attempt))
    stream = F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("\0")), 256))

    def octet(at: int) -> Column:
        return (F.conv(F.substring(stream, at, 4), 16, 10).cast("int") % 254 + 1).cast("string")

    result = (F.when(kind == "mail", F.concat(
        _replaced_symbols(F.substring_index(entity, "@", 1), stream), F.substring(stream, 60, min(attempt, 20)), F.lit("@"), _picked("example.com example.org example.net", stream, 90)))
        .when(kind == "network", F.concat_ws(".", octet(13) if attempt else F.lit("10"), octet(1), octet(5), octet(9)))
        .when(kind == "code", _replaced_symbols(entity, stream)))
    # Syllables are few; a further attempt makes names, and mail addresses, longer, so there are always enough.
    for script, (starts, ends) in SURNAMES.items():
        result = result.when(kind == f"surname {script}", F.concat(
            _picked(starts, stream, 1), *(F.lower(_picked(starts, stream, 10 + 3 * i)) for i in range(min(attempt, 20))), _picked(ends, stream, 4)))
    return result


def _exchanged(kind: Column, name: Column, key: str) -> Column:
    """For a listed given name the next one of its kind, in a circle that the key puts in order."""
    result = F.lit(None).cast("string")
    for given, listed in GIVEN.items():
        order = sorted(listed, key=lambda n: sha256(f"{key}\0{n}".encode()).digest())
        circle = F.map_from_arrays(*(F.split(F.lit(" ".join(words)), " ") for words in (order, order[1:] + order[:1])))
        result = F.when(kind == f"given {given}", F.try_element_at(circle, name)).otherwise(result)
    return result


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, entity, surrogate) for distinct rows (kind, entity).

    Given names follow from the key alone. Of other entities that draw the same
    surrogate, the first in code-point order gets it and the others draw again; so does
    an entity whose surrogate is itself an entity of the collection.
    """
    is_given = F.col("kind").startswith("given")
    given = entities.where(is_given).withColumn("surrogate", _exchanged(F.col("kind"), F.col("entity"), key))
    pending, done, attempt = entities.where(~is_given), None, 0
    real = entities.select("kind", F.lower("entity").alias("lowered")).distinct()
    while True:
        drawn = stored(pending.withColumn("surrogate", _surrogate(F.col("kind"), F.col("entity"), key, attempt)), "surrogates")
        first = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        free = first.withColumn("lowered", F.lower("surrogate")).join(real, ["kind", "lowered"], "left_anti").drop("lowered")
        if done is not None:
            free = free.join(done, ["kind", "surrogate"], "left_anti")
        free = free.select("kind", "entity", "surrogate")
        done = stored(free if done is None else done.union(free), "surrogates")
        pending = drawn.select("kind", "entity").join(done, ["kind", "entity"], "left_anti")
        if pending.isEmpty():
            return done.union(given.select("kind", "entity", "surrogate"))
        attempt += 1


def with_marks(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with OPEN and CLOSE around each entity in the text.

    The fixed pattern finds all entities but later mentions of a name; those are then
    looked for with a short pattern of the text's own names.
    """
    found = docs.withColumn(text_col, F.regexp_replace(
        F.translate(text_col, OPEN + CLOSE, ""), F.lit(ENTITY), F.lit(f"{OPEN}$0{CLOSE}")))
    named = found.withColumn("_names", F.array_distinct(F.regexp_extract_all(text_col, F.lit(rf"{OPEN}([^{CLOSE}@\d]+){CLOSE}"), 1)))
    # A mention stands alone and outside of the marks.
    mention = F.concat(F.lit(rf"(?<![\p{{L}}{OPEN}])(?:"), F.array_join("_names", "|"),
                       F.lit(rf")(?![\p{{L}}{CLOSE}])(?![^{OPEN}{CLOSE}]*{CLOSE})"))
    return named.withColumn(text_col, F.when(F.size("_names") > 0, F.regexp_replace(
        text_col, mention, F.lit(f"{OPEN}$0{CLOSE}"))).otherwise(F.col(text_col))).drop("_names")


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace every mail and network address, number, token and name of ENTITY in the whole texts.

    A name found once in a text is replaced wherever it stands in that text. Not
    recognised are names in scripts without capitals, given names that stand alone throughout,
    and unlisted names without a title or listed given name. Names of firms and
    products that look like persons are replaced, too.

    Only the entities' own characters change; the non-characters OPEN and CLOSE are dropped. Texts
    without entities, and null, stay as they are; so do all other columns. ``n_entities``
    tells how many were replaced in a row (a column of that name is overwritten).

    Texts are searched once and stored. Only those with entities move again, to meet their surrogates.
    """
    kept = [c for c in docs.columns if c not in (text_col, "n_entities")]
    # Columns get numbers for names, so none can clash with those made here.
    numbered = docs.select(*(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)), F.col(text_col).alias("text"),
                           F.monotonically_increasing_id().alias("row"))
    marked = stored(with_marks(numbered, "text"), "marked")
    has_entities = F.coalesce(F.contains("text", F.lit(OPEN)), F.lit(False))
    # Text and entities take turns.
    parts = F.split("text", f"[{OPEN}{CLOSE}]", -1)
    private = marked.where(has_entities).withColumn("parts", parts)
    original = F.filter("parts", lambda _, i: i % 2 == 1)
    found = stored(private.select("row", F.posexplode(original).alias("place", "original"))
                   .withColumn("name", _capitalised(F.col("original"))).withColumn("kind", _kind(F.col("name")))
                   .withColumn("entity", _normal(F.col("name"), F.col("kind"))).drop("name"), "entities")
    surrogates = assign_surrogates(found.select("kind", "entity").distinct(), key)
    spelled = (found.join(surrogates, ["kind", "entity"])
               .select("row", "place", _spelled(F.col("surrogate"), F.col("original"), F.col("kind")).alias("new"))
               .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "new"))).alias("new")))
    between = F.filter("parts", lambda _, i: i % 2 == 0)
    joined = F.array_join(F.zip_with(between, F.col("new.new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    others = [F.col(f"_{i}").alias(c) for i, c in enumerate(kept)]
    # A merge join at any size: a broadcast would only serve small tables.
    replaced = private.join(spelled.hint("merge"), "row").select(*others, joined.alias(text_col), F.size("new").alias("n_entities"))
    return marked.where(~has_entities).select(*others, F.col("text").alias(text_col), F.lit(0).alias("n_entities")).unionByName(replaced)
