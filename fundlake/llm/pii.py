"""Replace personal data by keyed surrogates of the same type and format.

Everything runs as DataFrame expressions.  One pattern finds all entities; each
distinct one gets a surrogate derived from a secret key.  Surrogates that clash
with each other or with a real entity are drawn again, so different entities
stay different and every mention of one entity reads alike in all documents.
"""

from __future__ import annotations

import hashlib
import itertools
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.scratch import fresh_store, save
from fundlake.plans.store import TableStore

# Given names by gender and script. A name is replaced by another of its own group.
GIVEN_NAMES = {
    "female, Latin": "Abigail Agnes Alexandra Alice Alicia Alison Allison Amanda Amelia Amy Ana Andrea Angela Anita Ann Anna Anne Annette "
    "Antonia Ashley Audrey Barbara Beatrice Beth Betty Beverly Birgit Brenda Brigitte Camille Carla Carmen Carol Caroline Carolyn "
    "Catherine Cécile Charlotte Cheryl Chloe Christina Christine Cindy Claire Clara Claudia Cristina Cynthia Daniela Deborah Debra "
    "Denise Diana Diane Donna Doris Dorothy Elena Elisabeth Elizabeth Ella Ellen Emily Emma Erika Esther Eva Evelyn Fatima Fiona "
    "Frances Françoise Gabriele Gisela Gloria Hannah Heather Heidi Heike Helen Helena Ingrid Irene Isabel Isabella Jacqueline Jane "
    "Janet Janice Jean Jennifer Jessica Joan Joanna Joyce Judith Judy Julia Julie Karen Karin Katharina Katherine Kathleen Kathryn "
    "Katie Kelly Kimberly Kristen Laura Lauren Leah Linda Lisa Louise Lucia Lucy Lynn Madeleine Margaret Maria María Marie Marilyn "
    "Marta Martha Martina Mary Megan Melissa Michelle Monica Monika Nadia Nancy Natalie Nathalie Nicole Nina Olivia Pamela Patricia "
    "Paula Petra Priya Rachel Rebecca Renate Rita Rosa Ruth Sabine Samantha Sandra Sara Sarah Sharon Shirley Silvia Simone Sofia "
    "Sonia Sophia Sophie Stephanie Susan Susanne Sylvia Tanja Teresa Theresa Tina Ursula Valerie Vanessa Vera Veronica Wendy Yvonne",
    "male, Latin": "Aaron Adam Adrian Ahmed Alan Albert Alejandro Alex Alexander Alfred Ali Allen Andreas Andrew Anthony Antonio Arthur "
    "Barry Ben Benjamin Bernard Bernd Bill Bob Brandon Brian Bruce Bryan Carl Carlos Charles Chris Christian Christopher Claude Craig "
    "Dan Daniel David Dennis Diego Dieter Donald Douglas Edward Edwin Enrique Eric Erik Ernest Eugene Fernando Francis Francisco "
    "François Frank Franz Fred Frederick Fritz Gary Geoffrey George Gerald Gerhard Gilbert Giovanni Giuseppe Greg Gregory Günter "
    "Hans Harold Harry Heinz Helmut Henri Henry Herbert Howard Hugo Ian Isaac Ivan Jack Jacob Jacques James Jason Javier Jeff "
    "Jeffrey Jeremy Jerry Jim Joe Johann John Jonathan Jorge José Joseph Joshua Juan Julian Jürgen Justin Karl Keith Kenneth Kevin "
    "Klaus Kurt Larry Lawrence Leo Leon Leonard Louis Luca Lucas Luis Lukas Manfred Manuel Marco Marcus Mario Mark Markus Martin "
    "Matthew Matthias Max Michael Michel Miguel Mike Mohamed Mohammed Muhammad Nathan Nicholas Nicolas Oliver Oscar Otto Pablo "
    "Patrick Paul Pedro Peter Philip Philippe Phillip Pierre Rafael Rainer Ralph Raymond Richard Robert Roberto Roger Roland Ronald "
    "Roy Rudolf Russell Ryan Sam Samuel Scott Sean Sebastian Sergio Simon Stefan Stephen Steve Steven Stuart Terry Theodore Thomas "
    "Tim Timothy Tobias Todd Tom Tony Uwe Victor Vincent Walter Werner Wilhelm William Wolfgang",
    "female, Cyrillic": "Александра Алина Алла Анастасия Анна Валентина Вера Виктория Галина Дарья Евгения Екатерина Елена Ирина Ксения "
    "Лариса Людмила Марина Мария Надежда Наталья Нина Оксана Ольга Светлана Татьяна Юлия",
    "male, Cyrillic": "Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валерий Василий Виктор Виталий Владимир Вячеслав Георгий "
    "Григорий Денис Дмитрий Евгений Иван Игорь Илья Кирилл Константин Максим Михаил Никита Николай Олег Павел Пётр Роман Сергей "
    "Степан Юрий",
}
TITLES = "Mr Mrs Ms Miss Mister Dr Prof Herr Frau Madame Monsieur Mme Señor Señora"
# Small words before a surname.
PARTICLES = "van von der den de del della di da dos du la le ten ter zu bin ibn al"
INITIALS = (string.ascii_uppercase, "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ")
# Sixteen syllables for made-up surnames of each script, one for each hexadecimal digit.
SYLLABLES = {
    "Latin": "bar ben dal den fal gar hol kel lan mer nor pel ras sel tor win",
    "Cyrillic": "бар бел вал гор дан ждан зор кал лан мир нор пет рас сол тим чер",
}

_SECRET_WORD = "(?i:password|passwd|pwd|token|secret|api[_-]?key)"
# After "is" only a word with a digit is taken for a secret.
_SECRET_NAME = _SECRET_WORD + r"(?:\s*[=:]\s*[\"']?|\s+is\s+[\"']?(?=[A-Za-z_/+-]*[0-9]))"


def _any_of(words: str) -> str:
    """Pattern for one of ``words``, by first letter, so that most of them are never tried."""
    tails: dict[str, list[str]] = {}
    for word in sorted(set(words.split())):
        tails.setdefault(word[0], []).append(word[1:])
    return "(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in tails.items()) + ")"


_TITLE = _any_of(TITLES) + r"\.?"
_GIVEN = _any_of(" ".join(GIVEN_NAMES.values()))
_INITIAL = r"\p{Lu}(?:\.\p{Lu})*+\.?"
_PARTICLE = _any_of(PARTICLES)
# A capitalised word of two letters or more; the s of a genitive does not belong to it.
_SURNAME = r"\p{Lu}(?:\p{L}|['’]\p{Lu})\p{L}*+(?:['’-]\p{Lu}\p{L}*+)*+"
_TO_SURNAME = rf"(?:[ -](?:{_GIVEN}|{_INITIAL})(?![\p{{L}}])){{0,4}}(?: {_PARTICLE}){{0,3}} {_SURNAME}"
# Words around two capitalised ones that tell of a person, and words after a name that tell of something named for one.
_BEFORE_PERSON = "Dear named author contact told asked interviewed married thanked signed colleague"
_AFTER_PERSON = "said says wrote writes told asked replied answered explained lives lived joined founded"
_NAMED_FOR = (
    "Academy Airport Avenue Award Bank Bridge Business Cathedral Center Centre Church College Company Council Cup Daily Foundation Gazette Group "
    "Hall Hospital House Inc Institute Island Lake Library Medal Monitor Mountain Museum Park Platz Post Prize Road School Science Society "
    "Square Stadium Station Straße Street Theatre Times Tower Trust University"
)
_THING = rf"(?! (?:{_any_of(_NAMED_FOR)})(?![\p{{L}}]))"
_PERSON = (
    rf"(?:(?<=(?<![\p{{L}}])(?:{'|'.join(_BEFORE_PERSON.split())}) )|(?={_SURNAME} {_SURNAME} (?:{'|'.join(_AFTER_PERSON.split())})(?![\p{{L}}])))"
    rf"{_SURNAME} (?!{_any_of(_NAMED_FOR)}(?![\p{{L}}])){_SURNAME}"
)
_IP = r"(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": _SECRET_NAME + r"[A-Za-z0-9_/+-]{8,}+",
    "access key": r"(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": _IP,
    "ipv6": r"(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6}(?![0-9A-Za-z:])",
    # a whole row of numbers, up to an e-mail address; what it holds is told apart later
    "numbers": r"(?:\+|(?=\(?(?:[0-9][ .()-]{0,3}){8}))\(?[0-9]++(?:[ .()-]{1,3}(?![A-Za-z0-9._%+-]++@)[0-9]++)*+",
    # after a title, a word before the surname may be a given name that no list has
    "name": rf"(?:{_TITLE}(?: {_TITLE}){{0,2}}(?: {_GIVEN}(?![\p{{L}}])| {_SURNAME}(?= (?:{_INITIAL} )?{_SURNAME}))?|{_GIVEN}){_TO_SURNAME}{_THING}|{_PERSON}{_THING}",
}
# Phone numbers show a plus, a leading zero, brackets or the grouping 3-3-4. What only spaces part must stand alone, or any table would hold some.
_END, _ALONE_END = r"(?![0-9]|[.-][0-9])", r"(?![ .-]?[0-9])"
# a card number may come before
_ALONE = r"(?:(?<![0-9][ .-])|(?<=" + "[0-9]{4}[ -]" * 4 + "))"
_ABROAD = r"(?:(?:\+|00)[0-9]{1,3}[ .-]?)"
_LATER = r"[0-9]{3,4}[ .-][0-9]{3,4}"
PHONES = [
    rf"{_ABROAD}?\([0-9]{{2,4}}\)[ .-]?{_LATER}{_END}",
    rf"{_ABROAD}?(?:[0-9]{{3}}-[0-9]{{3}}-|[0-9]{{3}}[.][0-9]{{3}}[.])[0-9]{{4}}{_END}",
    rf"{_ABROAD}[0-9]{{2,4}}[ .-]{_LATER}(?:[.-][0-9]{{1,4}}(?![0-9])| [0-9]{{1,4}}(?![ .-]?[0-9])){{0,3}}{_END}",
    rf"{_ALONE}[0-9]{{3}} [0-9]{{3}} [0-9]{{4}}{_ALONE_END}",
    rf"{_ALONE}0[1-9][0-9]{{0,3}}(?:(?: [0-9]{{2,4}}){{2,4}}|(?:[.-][0-9]{{2,4}}){{2,4}}){_ALONE_END}",
    r"\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}(?![0-9])){2,5}" + _END,
    r"\+[0-9]{8,15}(?![0-9])",
]
# Card numbers as they are written. Groups of four with more than four other numbers on one side are part of a table.
_ISSUER = "(?:4[0-9]|5[0-8]|2[2-7]|6[0-9]|3[0-9])[0-9]{2}"
_FOURS = "{1}(?:{0}[0-9]{{4}}){{3}}(?!(?:{0}[0-9]{{1,7}}){{5}})(?<!" + "[0-9]{{1,7}}{0}" * 5 + "[0-9]{{4}}{0}" * 3 + "[0-9]{{4}})"
CARD = (
    f"(?:{_FOURS.format(' ', _ISSUER)}|{_FOURS.format('-', _ISSUER)}|3[47][0-9]{{2}}(?: [0-9]{{6}} |-[0-9]{{6}}-)[0-9]{{5}}|{_ISSUER}[0-9]{{9,15}})(?![0-9])"
)
# What a row of numbers can hold.
NUMBERS = {"card": CARD, "ip": _IP, "national id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])", "phone": "|".join(PHONES)}
NUMBER = r"(?<![0-9.+-])(?:" + "|".join(NUMBERS.values()) + ")"
# Words of a name that are not its surname.
NOT_SURNAME = rf"^(?:{_TITLE}|{_GIVEN}(?:-{_GIVEN})*|{_INITIAL}|{_PARTICLE}| )$"
# Words that may repeat a part of a name found elsewhere in the text.
LONE_NAME = r"(?<![\p{L}0-9@_'’-])\p{L}{2,}+(?:['’-]\p{Lu}\p{L}*+)*+(?![\p{L}0-9@_])"
# Kinds that are written with or without spaces and signs.
SPACED = ("card", "phone", "iban", "national id")
# An entity starts where no word, number or address goes on.
ENTITY = r"(?<![\p{L}0-9._%+@-])(?=[\p{L}0-9(+._%-])(?:" + "|".join(PATTERNS.values()) + ")"

# Draws of surrogates as long as the entity, before they grow.
SAME_LENGTH_DRAWS = 4
_DIGEST = "sha2(concat_ws('|', secret, kind, core, attempt), 256)"
# A number from 0 to 255 for the i-th character, from the digest.
_DRAW = "cast(conv(substr(digest, 2 * ((i - 1) % 32) + 1, 2), 16, 10) as int)"


def _kind(text: Column, patterns: dict[str, str]) -> Column:
    """Type of one match, by the first pattern that covers it whole; the last type needs the words around it."""
    *patterns_before, last = patterns
    kind = F.lit(last)
    for name in reversed(patterns_before):
        kind = F.when(text.rlike(f"^(?:{patterns[name]})$"), F.lit(name)).otherwise(kind)
    return kind


def _luhn_sum(digits: str) -> str:
    """SQL: Luhn sum of a string of digits."""
    doubled = f"transform(sequence(1, length({digits})), p -> cast(substr({digits}, length({digits}) + 1 - p, 1) as int) * (2 - p % 2))"
    return f"aggregate({doubled}, 0, (total, d) -> total + if(d > 9, d - 9, d))"


def _luhn(digits: Column) -> Column:
    """Luhn sum of a string of digits."""
    backwards = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), lambda digit, i: digit.cast("int") * (1 + i % 2))
    return F.aggregate(backwards, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d))


def _number_kind(number: Column) -> Column:
    """Type of one number; cards need a valid check digit."""
    card = number.rlike(f"^(?:{CARD})$")
    valid = _luhn(F.regexp_replace(number, "[^0-9]", "")) % 10 == 0
    # a row has one more gap than it has numbers
    return F.when(number.isNull(), None).when(card, F.when(valid, "card")).otherwise(_kind(number, {kind: form for kind, form in NUMBERS.items() if kind != "card"}))


def _part(kind: Column | None, body: Column) -> Column:
    return F.struct((F.lit(None) if kind is None else kind).cast("string").alias("kind"), body.alias("body"))


def _parts(found: DataFrame) -> DataFrame:
    """Cut each match into ``parts``: entities with their ``kind``, and without one the text that stays."""
    match, kind = F.col("match"), F.col("kind")
    row = F.when(kind == "numbers", match)
    numbers = F.zip_with(
        F.split(row, NUMBER, -1),
        F.regexp_extract_all(row, F.lit(NUMBER), F.lit(0)),
        lambda plain, number: F.array(_part(None, plain), _part(_number_kind(number), number)),
    )
    words = F.split(match, "(?<= )|(?= )")
    surname = lambda word, i: (i == F.size(words) - 1) | ~word.rlike(NOT_SURNAME)
    name = F.transform(words, lambda word, i: _part(F.when(surname(word, i), "name").when(word != " ", "given"), word))
    prefix = F.regexp_extract(match, f"^{_SECRET_NAME}", 0)
    secret = F.array(_part(None, prefix), _part(kind, F.substr(match, F.length(prefix) + 1)))
    parts = F.when(kind == "numbers", F.flatten(numbers)).when(kind == "name", name).when(kind == "secret", secret)
    found = found.select("match", parts.otherwise(F.array(_part(kind, match))).alias("parts"))
    return found.where(F.exists("parts", lambda part: part["kind"].isNotNull()))


def _core(kind: Column, body: Column) -> Column:
    """Plain form of an entity, the same for all ways to write it."""
    core = F.when(kind.isin(*SPACED), F.regexp_replace(body, "[^0-9A-Za-z]", ""))
    return core.when(kind.isin("email", "name"), F.lower(body)).otherwise(body)


def _surrogate(attempt: int) -> dict[str, str]:
    """SQL for each kind: a surrogate of ``core`` drawn from ``digest``."""
    same_shape = (
        "array_join(transform(sequence(1, length({of})), i -> case"
        f" when substr({{of}}, i, 1) rlike '[0-9]' then substr('0123456789', {_DRAW} % 10 + 1, 1)"
        f" when substr({{of}}, i, 1) rlike '[A-Z]' then substr('{string.ascii_uppercase}', {_DRAW} % 26 + 1, 1)"
        f" when substr({{of}}, i, 1) rlike '\\\\p{{{{L}}}}' then substr('{string.ascii_lowercase}', {_DRAW} % 26 + 1, 1)"
        " else substr({of}, i, 1) end), '')"
    )
    hexadecimal = f"array_join(transform(sequence(1, length(core)), i -> substr('0123456789abcdef', {_DRAW} % 16 + 1, 1)), '')"
    digits = same_shape.format(of="core")
    # after a few draws from the same space as the entities, from ever larger ones
    longer = max(0, attempt - SAME_LENGTH_DRAWS + 1)
    more = f"array_join(transform(sequence(33 - {min(longer, 32)}, 32), i -> {{of}}), '')" if longer else "''"
    more_letters = more.format(of=f"substr('{string.ascii_lowercase}', {_DRAW} % 26 + 1, 1)")
    more_digits = more.format(of=f"{_DRAW} % 10")
    card = f"concat(substr(core, 1, 1), substr({digits}, 2, length(core) - 2))"
    syllables = {
        script: f"array_join(transform(sequence(1, {3 + attempt}), i -> element_at(split('{parts}', ' '), {_DRAW} % 16 + 1)), '')"
        for script, parts in SYLLABLES.items()
    }
    return {
        # one surrogate domain for each real one, under a name reserved for examples
        "email": "concat(" + same_shape.format(of="split_part(core, '@', 1)") + f", {more_letters}, '@', " + "translate(substr(sha2(concat(secret, "
        "split_part(core, '@', 2)), 256), 1, 10), '0123456789', 'ghijklmnop'), '.example')",
        "secret": f"concat(if(core rlike '^[0-9a-f]+$', {hexadecimal}, {digits}), {more_digits})",
        "access key": f"concat(substr(core, 1, 4), substr({digits}, 5))",
        "iban": f"concat(substr(core, 1, 2), substr({digits}, 3))",
        "ip": f"array_join(transform(sequence(1, 4), i -> {_DRAW} % 254 + 1), '.')",
        # under the prefix kept for examples
        "ipv6": "concat('2001:db8', regexp_replace(substr(digest, 1, 24), '(.{4})', ':$1'))",
        "card": f"concat({card}, (10 - {_luhn_sum(f'concat({card}, 0)')} % 10) % 10)",
        "national id": digits,
        "phone": f"concat(substr(core, 1, 1), substr({digits}, 2), {more_digits})",
        "name": f"initcap(if(core rlike '\\\\p{{IsCyrillic}}', {syllables['Cyrillic']}, {syllables['Latin']}))",
    }


def key_table(spark: SparkSession, key: str) -> DataFrame:
    """What ``key`` decides, as one row, so that query plans and event logs never show it.

    Each given name gives way to the next one of its group, in an order that the key decides.
    """
    pairs = {}
    for names in map(str.split, GIVEN_NAMES.values()):
        ring = sorted(names, key=lambda name: hashlib.sha256(f"{key}|{name}".encode()).digest())
        pairs |= dict(zip(ring, [*ring[1:], ring[0]]))
    shift = 1 + hashlib.sha256(f"{key}|initials".encode()).digest()[0] % 25
    turned = "".join(letters[shift:] + letters[:shift] for letters in INITIALS)
    row = {"secret": hashlib.sha256(key.encode()).hexdigest(), "old_names": list(pairs), "new_names": list(pairs.values()), "initials": turned}
    return F.broadcast(spark.createDataFrame(pa.Table.from_pylist([row])))


def surrogates(entities: DataFrame, keys: DataFrame, store: TableStore) -> DataFrame:
    """``(kind, core, surrogate)``: one for each distinct entity, never shared and never a real entity.

    Entities of a short format that still wait after a few draws get longer
    surrogates, one character more with every draw, so that all find a free one.
    """
    plain = F.lower(F.col("surrogate"))
    waiting, given = entities, None
    for attempt in itertools.count():
        cases = " ".join(f"when '{kind}' then {sql}" for kind, sql in _surrogate(attempt).items())
        drawn = waiting.join(keys).withColumn("attempt", F.lit(attempt)).withColumn("digest", F.expr(_DIGEST))
        drawn = drawn.withColumn("surrogate", F.expr(f"case kind {cases} end")).withColumn("plain", plain)
        drawn = save(drawn.select("kind", "core", "surrogate", "plain"), store, f"drawn_{attempt}")
        taken = entities.select("kind", F.lower("core").alias("plain"))
        taken = taken if given is None else taken.union(given.select("kind", "plain"))
        first = drawn.groupBy("kind", "plain").agg(F.min("core").alias("core")).join(taken, ["kind", "plain"], "left_anti")
        fine = save(drawn.join(first.select("kind", "core"), ["kind", "core"], "left_semi"), store, f"given_{attempt}")
        given = fine if given is None else given.union(fine)
        waiting = save(drawn.join(fine, ["kind", "core"], "left_anti").select("kind", "core"), store, f"waiting_{attempt}")
        if waiting.isEmpty():
            return given.select("kind", "core", "surrogate")


def _given_names(word: str) -> Column:
    """Surrogate of given names and initials, by the key table's columns; titles and particles stay."""
    initials = F.call_function("translate", F.col(word), F.lit("".join(INITIALS)), F.col("initials"))
    names = F.transform(F.split(word, "-"), lambda name: F.coalesce(F.get("new_names", F.array_position("old_names", name).cast("int") - 1), name))
    return F.when(F.col(word).rlike(f"^{_INITIAL}$"), initials).otherwise(F.array_join(names, "-"))


def _renamed(word: Column, names: Column) -> Column:
    """The surrogate of a word that repeats a part of a name, also in capitals or small letters; null for other words."""
    at = F.array_position(F.transform(names["old"], F.lower), F.lower(word)).cast("int") - 1
    new = F.get(names["new"], at)
    in_capitals = (word == F.upper(word)) & (F.get(names["old"], at) != word)
    return F.when(in_capitals, F.upper(new)).when(word == F.lower(word), F.lower(new)).otherwise(new)


def _rename_again(plain: Column, names: Column) -> Column:
    """Text between entities, with the surrogates in ``names`` for words that repeat a part of a name."""
    words = F.regexp_extract_all(plain, F.lit(LONE_NAME), F.lit(0))
    pieces = F.zip_with(F.split(plain, LONE_NAME, -1), words, lambda gap, word: F.array(gap, F.coalesce(_renamed(word, names), word)))
    return F.array_join(F.flatten(pieces), "")


def replace_personal_data(docs: DataFrame, key: str, store: TableStore | None = None) -> DataFrame:
    """``docs`` with surrogates for personal data in ``text``, plus ``n_entities``, the number of replaced mentions.

    Covers e-mail addresses, phone, card, account and national identity numbers,
    IP addresses, passwords and access keys, and people, known by a common given
    name, a title or the words around them, also where the text repeats one part
    of their name.  Card numbers count only with a valid check digit, and
    surrogates have one too.  Numbers in tables stay, as do things named for a
    person.  Texts without personal data, and null texts, stay as they are;
    repeated rows stay; an empty table gives no rows.  All other columns stay,
    whatever their names; one named ``n_entities`` is replaced.

    Texts without a match go straight through; only the others are joined.
    """
    store = store or fresh_store(docs, "personal-data")
    spark, columns = docs.sparkSession, [name for name in docs.columns if name != "n_entities"]
    keys = key_table(spark, key)
    # few texts hold any of the signs that an entity needs, so most skip the long pattern
    possible = F.col("text").rlike(rf"[0-9@]|{_SECRET_WORD}|(?<!\p{{L}})(?:{_TITLE}|{_GIVEN})[ -]\p{{L}}|{_SURNAME} {_SURNAME}")
    matched = F.coalesce(possible & F.col("text").rlike(ENTITY), F.lit(False))
    held = docs.where(matched).select(F.struct(*columns).alias("doc"), F.monotonically_increasing_id().alias("id"))
    held = save(held.withColumn("matches", F.regexp_extract_all("doc.text", F.lit(ENTITY), F.lit(0))), store, "found")
    mentions = held.select("id", F.posexplode("matches").alias("place", "match"))
    known = held.select(F.explode("matches").alias("match")).distinct().withColumn("kind", _kind(F.col("match"), PATTERNS))
    parts = _parts(known).select("match", F.posexplode("parts").alias("place", "part")).select("match", "place", "part.*")
    parts = save(parts.withColumn("core", _core(F.col("kind"), F.col("body"))), store, "parts")
    drawn = F.col("kind").isNotNull() & (F.col("kind") != "given")
    given = surrogates(parts.where(drawn).select("kind", "core").distinct(), keys, store)
    # numbers keep the spaces and signs of each mention
    filled = F.expr(
        "array_join(transform(sequence(1, length(body)), i -> if(substr(body, i, 1) rlike '[0-9A-Za-z]', "
        "substr(surrogate, length(regexp_replace(substr(body, 1, i), '[^0-9A-Za-z]', '')), 1), substr(body, i, 1))), '')"
    )
    filled = F.concat(filled, F.expr("substr(surrogate, length(core) + 1)"))
    new = F.when(F.col("kind").isin(*SPACED), filled).otherwise(F.col("surrogate"))
    entities = parts.join(given, ["kind", "core"]).select("match", "place", "kind", "body", new.alias("new"))
    new = F.when(F.col("kind") == "given", _given_names("body")).otherwise(F.col("body"))
    others = parts.where(~drawn).join(keys).select("match", "place", "kind", "body", new.alias("new"))
    part_of_name = F.col("kind").isin("given", "name") & (F.col("body") != F.col("new")) & F.col("body").rlike(f"^{_SURNAME}$")
    replaced = entities.union(others).groupBy("match").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("place", "new")))["new"], "").alias("new"),
        # a name counts once, however many words it has
        F.when(F.bool_or(F.col("kind") == "name"), 1).otherwise(F.count("kind")).alias("n"),
        F.collect_set(F.when(part_of_name, F.struct(F.col("body").alias("old"), "new"))).alias("names"),
    )
    replaced = save(replaced, store, "replaced")
    per_text = mentions.join(replaced, "match", "left").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("place", F.coalesce("new", "match").alias("new"))))["new"].alias("new"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("names")))).alias("names"),
    )
    # sorted on both sides at every size, so a larger corpus has the same plan
    joined = held.select("doc", "id").join(per_text.hint("merge"), "id").withColumn("between", F.split("doc.text", ENTITY, -1))
    names, named = F.col("names"), F.size("names") > 0
    between = F.when(named, F.transform("between", lambda plain: _rename_again(plain, names))).otherwise(F.col("between"))
    text = F.array_join(F.zip_with(between, "new", lambda plain, new: F.concat(plain, F.coalesce(new, F.lit("")))), "")
    words = F.flatten(F.transform("between", lambda plain: F.regexp_extract_all(plain, F.lit(LONE_NAME), F.lit(0))))
    again = F.when(named, F.size(F.filter(words, lambda word: _renamed(word, names).isNotNull()))).otherwise(0)
    changed = joined.select("doc", text.alias("changed"), (F.col("n") + again).cast("long").alias("mentions"))
    changed = changed.select(*[F.col("changed" if name == "text" else f"doc.`{name}`").alias(name) for name in columns], F.col("mentions").alias("n_entities"))
    return docs.where(~matched).select(*columns, F.lit(0).cast("long").alias("n_entities")).union(changed)
