"""Replace personal data by made-up data of the same kind.

E-mail addresses, phone, card, account and social security numbers, IP addresses,
access keys, quoted secrets, and people named with a title are found by pattern.  Each is
reduced to what identifies it, whatever its format: a phone number to its digits without the country,
a card to its digits, an address to its mailbox and its host in lower case, a person to
first name and surname.  A secret key determines the surrogate of each such identity, so it is the
same in all formats and all documents, and without the key nobody can tell whom it stands for.

Surrogates are written in the format of what they replace.  Letters stay letters of their
script (Latin or Cyrillic) and case, digits stay digits, hexadecimal stays hexadecimal, and separators, country
codes and titles stay as they are.  First names get the gender that the title tells.  Once a text
names a person with a title, that person's names are replaced wherever they stand in it, titled or not.

No two identities of a kind share a surrogate and no surrogate is a real identity.  Those that
do are drawn again until none is left; names and addresses then grow longer, so they don't run out.

Null texts stay null.  Texts without entities stay as they are, byte for byte.  Columns
named ``n_entities`` are replaced, all others pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.session import cut_lineage

TITLES = {"f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"],
          "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"],
          "": ["Dr", "Prof", "Doctor", "Professor", "Доктор", "Профессор"]}
# Names are put together from syllables; a first name ends as its gender often does.
SYLLABLES = {
    "latin": ["bar", "bel", "cor", "dan", "fer", "gal", "hal", "kes", "lan", "mar", "nor", "pel", "ros", "sel", "tor", "ven"],
    "cyrillic": ["бар", "вел", "гор", "дан", "зар", "кор", "лан", "мар", "нор", "пел", "рос", "сел", "тор", "фер", "хар", "чер"]}
ENDINGS = {"latin": {"f": "a", "m": "us", "": "en"}, "cyrillic": {"f": "а", "m": "ий", "": "о"}}
NAME = r"\p{Lu}\p{L}+(?:['’-]\p{Lu}\p{L}+)*"

# Alternatives are tried in this order.  No match starts or ends inside a longer number or word.
# Each begins with a test of one character, which rules out most places in a text at once.
PATTERNS = {
    "email": r"(?:(?<![\w.%+-])|\G)[\w.%+-]++@[\w-]+(?:\.[\w-]+){0,126}\.\p{L}{2,}",
    "secret": r"""(?<=["'])(?<=(?i:token|secret|password|api_key)\s{0,2}[=:]\s{0,2}["'])[^"'\s]{8,}(?=["'])""",
    "access_key": r"\bAKIA[0-9A-Z]{16}\b",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?=\d)(?<![\d.])\d{4}(?:[ -]?\d{4}){3}(?!\d)",
    "ip_address": r"(?=\d)(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "social_security": r"(?=\d)(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?=[\d+(])(?<![\d.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\d)"
             r"|(?=\+)(?<![\d.])\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,4}(?!\d)",
    "person": r"\b(?:" + "|".join(t for titles in TITLES.values() for t in titles) + rf")\.? {NAME}(?: {NAME})?",
}
ANY = "(?U)(?:" + "|".join(PATTERNS.values()) + ")"
KEPT = {"access_key": r"^AKIA", "account": r"^[A-Z]{2}", "phone": r"^\+\d{1,3}(?=[ .(-])[ .-]?"}  # written as it is
GROWING = ["mailbox", "host", "secret"]  # identities whose surrogates may be longer


def entity_kind(entity: Column) -> Column:
    """The first kind whose pattern the whole entity has; secrets are known by their surroundings alone."""
    kind = F.lit("secret")
    for name, pattern in reversed(PATTERNS.items()):
        if name != "secret":
            kind = F.when(entity.rlike(f"(?U)^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _kept(entity: Column, kind: Column) -> Column:
    start = F.lit("")
    for name, pattern in KEPT.items():
        start = F.when(kind == name, F.regexp_extract(entity, pattern, 0)).otherwise(start)
    return start


def _after(text: Column, start: Column) -> Column:
    return F.substr(text, F.char_length(start) + 1)


def _host(address: Column) -> Column:
    """The domain of an address without its last label, which stays."""
    return F.regexp_extract(address, r"@(.*)\.[^.]*$", 1)


def identities(entity: Column, kind: Column) -> Column:
    """What an entity stands for, as (kind, identity, gender): the parts that get surrogates."""
    def part(name: Column | str, identity: Column, gender: Column | None = None) -> Column:
        return F.struct((F.lit(name) if isinstance(name, str) else name).alias("kind"), identity.alias("identity"),
                        (F.lit(None).cast("string") if gender is None else gender).alias("gender"))

    bare = F.lower(F.regexp_replace(_after(entity, _kept(entity, kind)), r"[^\p{L}\p{N}]", ""))
    bare = F.when(kind == "phone", F.regexp_replace(bare, "^0+(?=.)", "")).otherwise(bare)
    title = F.regexp_extract(entity, r"^(\S+?)\.? ", 1)
    gender = F.when(title.isin(TITLES["f"]), "f").when(title.isin(TITLES["m"]), "m").otherwise("")
    names = F.slice(F.split(F.lower(entity), " "), 2, 2)
    people = F.transform(names, lambda name, i: part("name", name, F.when(i < F.size(names) - 1, gender)))
    return (F.when(kind == "email", F.array(part("mailbox", F.lower(F.substring_index(entity, "@", 1))), part("host", F.lower(_host(entity)))))
            .when(kind == "person", people)
            .when(kind.isin("secret", "ip_address"), F.array(part(kind, entity)))
            .otherwise(F.array(part(kind, bare))))


def _number(digest: Column, i: Column) -> Column:
    """A number from 0 to 65535 that stands at place ``i`` of a hex digest, which repeats from its end on."""
    return F.conv(F.substr(F.concat(digest, digest), F.pmod(i * 2, F.lit(128)) + 1, F.lit(4)), 16, 10).cast("int")


def _like(identity: Column, digest: Column) -> Column:
    """Other characters of the same script, case and kind; numbers don't start with 0."""
    hexadecimal = identity.rlike("^([0-9a-f]+|[0-9A-F]+)$")

    def other(c: Column, i: Column) -> Column:
        number, upper = _number(digest, i), F.when(c.rlike(r"\p{Lu}"), 32).otherwise(0)
        latin = F.chr(F.pmod(number, F.when(hexadecimal, 6).otherwise(26)) + 97 - upper)
        cyrillic = F.get(F.array(*[F.lit(letter) for letter in "абвгдежзиклмнопрстуфхцчшэюя"]), F.pmod(number, F.lit(27)))
        return (F.when(c.rlike("[0-9]"), F.when(i == 0, F.pmod(number, F.lit(9)) + 1).otherwise(F.pmod(number, F.lit(10))).cast("string"))
                .when(c.rlike(r"\p{IsCyrillic}"), F.when(upper > 0, F.upper(cyrillic)).otherwise(cyrillic))
                .when(c.rlike(r"\p{L}"), latin).otherwise(c))

    return F.array_join(F.transform(F.split(identity, ""), other), "")


def _name(identity: Column, gender: Column, digest: Column, draw: Column) -> Column:
    """A surname, or with a gender a first name, in lower case; every second draw makes it a syllable longer."""
    def made(script: str) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script]))
        count = F.when(gender.isNull(), 3).otherwise(2) + F.floor(draw / 2).cast("int")
        parts = F.transform(F.sequence(F.lit(1), count), lambda i: F.get(syllables, F.pmod(_number(digest, i * 2), F.lit(len(SYLLABLES[script])))))
        ending = F.lit("")
        for sex, letters in ENDINGS[script].items():
            ending = F.when(gender == sex, letters).otherwise(ending)
        return F.concat(F.array_join(parts, ""), ending)

    return F.when(identity.rlike(r"\p{IsCyrillic}"), made("cyrillic")).otherwise(made("latin"))


def surrogate(key: str) -> Column:
    """The surrogate of an identity (``kind, identity, gender``) for its ``draw``."""
    kind, identity, draw = F.col("kind"), F.col("identity"), F.col("draw")
    digest = F.sha2(F.concat_ws("\x00", F.lit(key), kind, identity, draw.cast("string")), 512)
    octets = F.concat_ws(".", *[(F.pmod(_number(digest, F.lit(2 * i)), F.lit(223)) + 1).cast("string") for i in range(4)])
    longer = F.when(kind.isin(GROWING), F.substr(digest, F.lit(1), F.floor(draw / 4).cast("int"))).otherwise("")
    return (F.when(kind == "ip_address", octets).when(kind == "name", _name(identity, F.col("gender"), digest, draw))
            .otherwise(F.concat(_like(identity, digest), longer)))


def assign_surrogates(parts: DataFrame, key: str) -> DataFrame:
    """(kind, identity, surrogate) for ``parts``; within a kind, surrogates differ from each other and from all identities."""
    # A name that is anybody's surname counts as one; the greatest gender decides between several.
    distinct = parts.groupBy("kind", "identity").agg(F.when(F.count("gender") == F.count("*"), F.max("gender")).alias("gender"))
    drawn = cut_lineage(distinct.withColumn("draw", F.lit(0)).withColumn("surrogate", surrogate(key)))
    while True:
        # Of several identities with one surrogate, the first keeps it.
        owners = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("owner"))
        real = drawn.select("kind", F.col("identity").alias("surrogate"), F.lit(True).alias("real"))
        checked = drawn.join(owners, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        # What holds neither letters nor digits has no other form.
        again = ((F.col("identity") != F.col("owner")) | F.col("real").isNotNull()) & F.col("identity").rlike(r"[\p{L}\p{N}]")
        if checked.where(again).isEmpty():
            return drawn.select("kind", "identity", "surrogate")
        redrawn = checked.select("kind", "identity", "gender", (F.col("draw") + again.cast("int")).alias("draw"))
        drawn = cut_lineage(redrawn.withColumn("surrogate", surrogate(key)))


def _cased(like: Column, text: Column) -> Column:
    """``text`` in lower or upper case, character by character as ``like``; what is longer stays."""
    made, shown = F.split(text, ""), F.split(like, "")
    return F.array_join(F.transform(made, lambda c, i: F.when(F.get(shown, i).rlike(r"\p{Lu}"), F.upper(c)).otherwise(c)), "")


def _filled(shape: Column, text: Column) -> Column:
    """The characters of ``text`` in place of the last letters and digits of ``shape``, whose separators stay."""
    start = F.struct(F.lit("").alias("done"), text.alias("left"))

    def step(state: Column, c: Column) -> Column:
        left, n = state["left"], F.char_length(state["left"])
        last = F.substr(left, n, F.lit(1))
        last = F.when(c.rlike(r"\p{Lu}"), F.upper(last)).otherwise(last)
        return F.when(c.rlike(r"[\p{L}\p{N}]") & (n > 0), F.struct(
            F.concat(last, state["done"]).alias("done"), F.substr(left, F.lit(1), n - 1).alias("left"))).otherwise(
            F.struct(F.concat(c, state["done"]).alias("done"), left.alias("left")))

    return F.aggregate(F.reverse(F.split(shape, "")), start, step, lambda state: state["done"])


def _written(entity: Column, kind: Column, made: Column) -> Column:
    """An entity's surrogate in its own format; ``made`` has the surrogates of its parts by kind."""
    address = F.concat(_cased(F.substring_index(entity, "@", 1), made["mailbox"]), F.lit("@"), _cased(_host(entity), made["host"]),
                       F.lit("."), F.substring_index(entity, ".", -1))
    start = _kept(entity, kind)
    return (F.when(kind == "email", address).when(kind.isin("secret", "ip_address"), made[kind])
            .otherwise(F.concat(start, _filled(_after(entity, start), made[kind]))))


def _replaced(text: Column, pattern: str, found: Column, by: Column) -> Column:
    """``text`` with each match of ``pattern``, listed in ``found``, put through the function ``by``."""
    return F.transform(F.array(found), lambda matches: F.array_join(F.transform(
        F.split(text, pattern), lambda piece, i: F.concat(piece, F.coalesce(by(F.get(matches, i)), F.lit("")))), ""))[0]


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in place of the entities in ``text``, plus ``n_entities``, how many patterns matched."""
    value = F.col(f"`{text}`")
    docs = docs.drop("n_entities").withColumn("_digest", F.unhex(F.md5(value)))
    matches = F.regexp_extract_all(value, F.lit(ANY), F.lit(0))
    found = cut_lineage(docs.select("_digest", F.explode(F.array_distinct(matches)).alias("entity")).distinct())

    entities = found.select("entity").distinct().withColumn("type", entity_kind(F.col("entity")))
    parts = cut_lineage(entities.select("entity", "type", F.inline(identities(F.col("entity"), F.col("type")))))
    made = parts.join(assign_surrogates(parts, key), ["kind", "identity"])
    # A person's names go by the word, anything else by the whole entity.
    names = made.where("kind = 'name'").select("entity", F.col("identity").alias("old"), F.col("surrogate").alias("new"))
    others = (made.where("kind <> 'name'").groupBy("entity", "type")
              .agg(F.map_from_entries(F.collect_list(F.struct("kind", "surrogate"))).alias("made"))
              .select("entity", F.col("entity").alias("old"), _written(F.col("entity"), F.col("type"), F.col("made")).alias("new")))
    new = names.withColumn("name", F.lit(True)).unionByName(others.withColumn("name", F.lit(False)))
    entries = lambda name: F.map_from_entries(F.collect_set(F.when(F.col("name") == name, F.struct("old", "new"))))
    by_text = found.join(new, "entity").groupBy("_digest").agg(entries(True).alias("_names"), entries(False).alias("_surrogates"))

    def renamed(word: Column) -> Column:
        name = F.element_at("_names", F.lower(word))
        return F.when(name.isNull(), word).when(F.upper(word) == word, F.upper(name)).otherwise(F.initcap(name))

    pattern = rf"(?U)(?<![\p{{L}}\p{{N}}]){NAME}"
    without = _replaced(value, ANY, matches, lambda entity: F.coalesce(F.element_at("_surrogates", entity), entity))
    joined = docs.join(by_text, "_digest", "left")
    joined = joined.withColumns({"n_entities": F.when(F.col("_surrogates").isNotNull(), F.size(matches)).otherwise(0),
                                 text: F.when(F.col("_surrogates").isNotNull(), without).otherwise(value)})
    words = F.regexp_extract_all(value, F.lit(pattern), F.lit(0))
    return (joined.withColumn(text, F.when(F.size("_names") > 0, _replaced(value, pattern, words, renamed)).otherwise(value))
            .drop("_digest", "_surrogates", "_names"))
