"""Find secrets such as keys and access tokens in texts, with a random forest that discards look-alikes.

A pattern lists candidates: whole private key blocks, passwords in connection URLs, any value assigned
to a word such as password or token, and runs of at least 16 key characters with a digit. What each
looks like and which words stand around it decide whether it is a secret or a checksum, an address, a
placeholder or a number. All of it is DataFrame work.

A null or empty text has no candidates. Equal secrets of a text give one finding each, numbered by
``position``; repeated rows give repeated findings. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.ordered import store

_KEY_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"
#: A private key from its first line to its last, or as far as its lines go.
_KEY_BLOCK = (
    r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+){0,99}-----END [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----|(?:\s{1,9}[A-Za-z0-9+/=]{16,}+)*+)"
)
_URL_PASSWORD = r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/@]{3,}+(?=@)"
#: What stands before a value that is assigned to a secret word; the short look back comes first, as it rules out most places.
_ASSIGNED = (
    r"(?<=[=:>]\s{0,2}[\"'`]?)(?<=(?i:passw(?:or)?d|passphrase|pwd|secret|token|credentials?|(?:api|access|secret|auth)[_-]?key)"
    r"[\"'`]?\s{0,2}(?:=>|:=|=|:)\s{0,2}"
)
CANDIDATE = "|".join([
    _KEY_BLOCK, _URL_PASSWORD, *(rf"{_ASSIGNED}{q})[^{q}\r\n]{{4,}}+(?={q})" for q in "\"'`"), rf"{_ASSIGNED})[^\s\"'`<>,;(){{}}\[\]]{{6,}}+", _KEY_RUN,
])
#: Characters kept on either side of a candidate.
CONTEXT = 60
#: Neighbouring pieces of text that fill the context, as a candidate has three characters at least.
_PIECES = 2 * CONTEXT // 3 + 1
THRESHOLD = 0.5
MASK = "[secret]"

#: Words that make up names and placeholders rather than random keys.
DICTIONARY = (
    "access account address api app asset auth backup base build bundle cache card case change check client cloud code "
    "commit config content count data date default demo digest download dummy error event example file font get group "
    "hash here home host image index insert item key level line link list local login main name number object option "
    "order page password path photo placeholder post product public query release report request response result sample "
    "secret server service session set site source static status string style sync table test text theme time title "
    "token type update upload user value version video view web width your"
).split()
SECRET_WORDS = "token|secret|passw|pwd|credential|api.?key|access.?key|private.?key|auth|bearer|signature"
HARMLESS_WORDS = "commit|revision|checksum|digest|sha-?[0-9]|md5|hash|uuid|guid|etag|order|invoice|account|card|phone|isbn|integrity"

FEATURES = [
    "length", "distinct_share", "digit_share", "upper_share", "symbol_share", "transitions", "hex_only",
    "dictionary_share", "in_path", "assigned", "quoted", "secret_word", "harmless_word", "secret_after",
    "key_block", "url_password", "after_colon", "code",
]


def candidates(documents: DataFrame) -> DataFrame:
    """One row per candidate: doc_id, position (from 0), candidate and the text before and after it."""
    texts = documents.select("doc_id", "text", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"))
    texts = texts.where(F.size("found") > 0).withColumn("between", F.split("text", CANDIDATE, -1))
    # The text in pieces, every second one a candidate; they are cut short before they leave the document's row.
    cut = lambda side: F.flatten(F.transform("between", lambda piece, i: F.array(
        side(piece, F.lit(CONTEXT)), side(F.coalesce(F.get("found", i), F.lit("")), F.lit(CONTEXT))
    )))
    rows = texts.select("doc_id", "found", cut(F.right).alias("ends"), cut(F.left).alias("starts"))
    rows = rows.select("doc_id", "ends", "starts", F.posexplode("found"))
    first = F.greatest(F.lit(1), 2 * F.col("pos") + 2 - _PIECES)
    before = F.array_join(F.slice("ends", first, 2 * F.col("pos") + 2 - first), "")
    after = F.array_join(F.slice("starts", 2 * F.col("pos") + 3, F.lit(_PIECES)), "")
    return rows.select(
        "doc_id",
        F.col("pos").alias("position"),
        F.col("col").alias("candidate"),
        F.right(before, F.lit(CONTEXT)).alias("before"),
        F.left(after, F.lit(CONTEXT)).alias("after"),
    )


def _flag(column: str, pattern: str) -> Column:
    return F.lower(column).rlike(pattern).cast("double")


def with_features(found: DataFrame) -> DataFrame:
    """Add the forest's features to candidates."""
    name, size = F.col("candidate"), F.length("candidate").cast("double")
    share = lambda pattern: F.regexp_count("candidate", F.lit(pattern)) / size
    changes = "(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"
    left = F.length(F.regexp_replace(F.lower(name), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    features = {
        "length": F.least(size, F.lit(200.0)),
        "distinct_share": F.size(F.array_distinct(F.split(name, ""))) / F.least(size, F.lit(64.0)),
        "digit_share": share("[0-9]"),
        "upper_share": share("[A-Z]"),
        "symbol_share": share("[+/_=-]"),
        "transitions": share(changes),
        "hex_only": _flag("candidate", "^[0-9a-f]+$"),
        "dictionary_share": 1 - left / size,
        "in_path": F.greatest(_flag("before", r"(://|www\.|[/\\.@?&#])[^\s\"']*$"), _flag("after", r"^[./@\\]\w"), _flag("candidate", "/.*/")),
        "assigned": _flag("before", r"([=:]|=>)\s*[\"'`]?$"),
        "quoted": _flag("before", "[\"'`]$"),
        "secret_word": _flag("before", rf"({SECRET_WORDS})[^\s]*(\s+[^\s]+)?\s*[^\s]*$"),
        "harmless_word": _flag("before", rf"({HARMLESS_WORDS})[^\s]*(\s+[^\s]+)?\s*[^\s]*$"),
        "secret_after": _flag("after", rf"^[^\s]*\s+({SECRET_WORDS})"),
        "key_block": _flag("candidate", "^-----begin "),
        "url_password": F.least(_flag("before", r"://[^\s/:@]*:$"), _flag("after", "^@")),
        "after_colon": _flag("before", r":\s+$"),
        "code": _flag("candidate", r"^[$%]|^[a-z_]+\.[a-z_.]+$|^(null|none|true|false|undefined|required|optional|string)$|^[*.x]+$"),
    }
    return found.withColumns({k: v.cast("double") for k, v in features.items()})


def example_findings(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Labelled findings made from templates (all values are made up): candidate, before, after, label.

    Teams with reviewed findings of their own pass those to ``fit_scanner`` instead.
    """
    number = F.col("id").cast("string")
    hexes = F.sha2(number, 256)
    mixed = F.regexp_replace(F.base64(F.unhex(F.sha2(F.concat(number, F.lit("m")), 256))), "=", "")
    digits = F.regexp_replace(F.sha2(F.concat(number, F.lit("d")), 512), "[a-f]", "")
    size = F.element_at(F.array(*map(F.lit, (20, 24, 32, 40, 40, 40))), (F.pmod(F.xxhash64("id"), F.lit(6)) + 1).cast("int"))
    key = F.when(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)) == 0, F.left(hexes, size)).otherwise(F.left(mixed, size))
    words = F.concat(F.lit("view_item_"), F.left(digits, F.lit(3)), F.lit("_update_list"))
    path = F.concat(F.lit("static/app/"), F.left(hexes, F.lit(12)), F.lit("/main"))
    syllable = lambda k: F.element_at(F.array(*map(F.lit, ("bra", "vel", "tor", "min", "quo", "zan", "lu", "fri", "gos", "pem"))), (F.pmod(F.xxhash64("id", F.lit(k)), F.lit(10)) + 1).cast("int"))
    word = F.concat(*map(syllable, (10, 11, 12)))
    phrase = F.concat_ws(" ", word, F.concat(*map(syllable, (13, 14))), F.concat(*map(syllable, (15, 16, 17))))
    short = F.concat(syllable(18), F.lit("!"), F.left(mixed, F.lit(6)), F.element_at(F.array(*map(F.lit, "#$%&")), (F.pmod("id", F.lit(4)) + 1).cast("int")))
    block = F.concat(F.lit("-----BEGIN RSA PRIVATE KEY-----\n"), mixed, F.lit("\n"), mixed, F.lit("\n-----END RSA PRIVATE KEY-----"))
    # Stored first, so that the templates below name columns instead of repeating how these are made.
    values = {"hexes": hexes, "digits": digits, "key": key, "words": words, "path": path, "word": word, "phrase": phrase, "short": short, "block": block}
    rows_with_values = store(spark.range(rows).select("id", *[value.alias(name) for name, value in values.items()]), "example_values")
    hexes, digits, key, words, path, word, phrase, short, block = map(F.col, values)
    templates = [
        (1, short, 'password = "', '"'), (1, short, "password: ", ""), (1, short, "DB_PASSWORD=", ""), (1, word, "password=", ""),
        (1, word, 'pwd = "', '"'), (1, phrase, 'passphrase: "', '"'), (1, phrase, "secret = '", "'"), (1, block, "", ""), (1, block, "key:\n", ""),
        (1, short, "postgres://admin:", "@db.example/app"), (1, word, "mysql://root:", "@10.0.0.5:3306/shop"),
        (0, word, "the secret: ", " and"), (0, word, "a token: ", " of"), (0, F.lit("your password here"), 'password = "', '"'),
        (0, F.lit("Enter your password"), 'password: "', '"'), (0, F.lit("required"), "password: ", ""), (0, F.lit("config.password"), "password = ", ""),
        (0, F.lit("request.token"), "token = ", ""), (0, F.lit("${PASSWORD}"), "password=", ""), (0, F.lit("********"), "password: ", ""), (0, F.lit("string"), "token: ", ""),
        (1, key, 'token = "', '"'), (1, key, "API_KEY=", ""), (1, key, "password: '", "'"), (1, key, "the access token is ", ""),
        (1, key, "Authorization: Bearer ", ""), (1, key, 'client_secret": "', '",'), (1, key, "aws_secret_access_key = ", ""),
        (1, key, 'auth_token="', '" for the secret store'), (0, F.left(hexes, F.lit(40)), "commit ", ""),
        (0, hexes, "sha256:", ""), (0, F.left(hexes, F.lit(32)), "md5 checksum = ", ""), (0, F.left(hexes, F.lit(40)), "see revision ", " of"),
        (0, F.left(hexes, F.lit(32)), "https://site.example/assets/", ".js"), (0, F.left(digits, F.lit(16)), "", ""),
        (0, F.left(digits, F.lit(16)), "order number: ", ""), (0, F.left(digits, F.lit(18)), "id = ", ""), (0, words, "calls ", "("),
        (0, words, 'name = "', '"'), (0, path, "see ", ".html"), (0, F.lit("your-api-key-here-123"), 'api_key = "', '"'),
        (0, F.lit("0000000000000000"), "token = ", ""), (0, F.left(hexes, F.lit(32)), "uuid: ", ""), (0, key, "", ""), (0, key, "etag: \"", "\""),
    ]
    kinds = F.array(*[
        F.struct(F.lit(label).alias("label"), value.alias("candidate"), F.lit(before).alias("before"), F.lit(after).alias("after"))
        for label, value, before, after in templates
    ])
    made = rows_with_values.select("id", F.explode(F.array(kinds[F.pmod(F.col("id"), F.lit(len(templates))).cast("int")])).alias("made"))
    loud = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(5)) == 0
    case = lambda column: F.when(loud, F.upper(column)).otherwise(F.col(column))
    prose = F.element_at(F.array(*map(F.lit, ("", "and then ", "as noted above, ", "line one\n"))), (F.pmod(F.xxhash64("id", F.lit(3)), F.lit(4)) + 1).cast("int"))
    return made.select(
        case("made.candidate").alias("candidate"),
        F.concat(prose, case("made.before")).alias("before"),
        F.concat(case("made.after"), F.lit(" and more")).alias("after"),
        F.col("made.label").cast("double").alias("label"),
    )


def fit_scanner(findings: DataFrame, trees: int = 40, depth: int = 7) -> PipelineModel:
    """Fit the forest on labelled findings (candidate, before, after, label: 1 for a secret).

    Findings and their features are each stored before they are used, so every plan stays small and nothing is computed
    again for each level of the trees.
    """
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, labelCol="label", featuresCol="features")
    usable = findings.where("candidate is not null and label is not null").fillna("", ["before", "after"])
    usable = store(usable.select("candidate", "before", "after", F.col("label").cast("double").alias("label")), "labelled_findings")
    featured = store(with_features(usable).select("label", *FEATURES), "labelled_features")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(featured)


def find_secrets(documents: DataFrame, scanner: PipelineModel) -> DataFrame:
    """One row per secret: doc_id, position among the text's candidates, secret and its score."""
    scored = scanner.transform(with_features(candidates(documents)))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "position", F.col("candidate").alias("secret"), score.alias("score")).where(
        F.col("score") >= THRESHOLD
    )


def mask_secrets(documents: DataFrame, scanner: PipelineModel) -> DataFrame:
    """All documents, with every secret in their texts replaced by ``MASK`` and n_chars adjusted.

    Rows without a doc_id or with a null text stay as they are.
    """
    found = find_secrets(documents.where("doc_id is not null"), scanner)
    secrets = found.groupBy("doc_id").agg(F.collect_set("secret").alias("_secrets"))
    longest_first = F.array_sort(
        "_secrets", lambda a, b: F.coalesce(F.nullif(F.length(b) - F.length(a), F.lit(0)), F.when(a < b, -1).when(a > b, 1).otherwise(0))
    )
    # A short password can also be part of an ordinary word, which stays.
    whole = lambda secret: F.concat(
        F.lit(r"(?<![A-Za-z0-9])\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])")
    )
    masked = F.aggregate(
        longest_first,
        F.col("text"),
        lambda text, secret: F.when(F.length(secret) < 16, F.regexp_replace(text, whole(secret), F.lit(MASK))).otherwise(
            F.replace(text, secret, F.lit(MASK))
        ),
    )
    joined = documents.join(secrets, "doc_id", "left").withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(masked))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        joined = joined.withColumn("n_chars", F.when(F.col("_secrets").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind)))
    return joined.select(*documents.columns)
