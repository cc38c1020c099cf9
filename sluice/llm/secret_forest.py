"""Find secrets in texts, with a random forest that removes false findings.

Every long run of key characters, every value assigned to a secret's name and every private key
in PEM form is a candidate.  A forest judges it by its length, how often its characters change
class, how much of it common words cover, where the text comes from and the words beside it.  It
is trained from labelled findings and then written as an SQL expression, so that texts are scanned
in place, without moving a row.  Keys of a known form are secrets whatever stands around them, and
code that only fetches a value is none, so the forest judges what lies between.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import job_dir

#: Words by which code and settings name a secret.
NAMES = "(?i:token|secret|passw|pwd|api_?key|access_?key|private|credential|auth)"
#: What stands before a value that is assigned to a secret's name or sent as a bearer token.
#: The sign after the word is looked for first, as few words have one.
ASSIGNED = (r"(?:(?=[\w-]++[\"']?\s*[:=])(?=[\w-]*?" + NAMES + r")[\w-]++[\"']?\s*[:=]=*+>?+\s*[\"']?(?:(?i:bearer|basic)\s+)?"
            r"|(?i:bearer)\s+(?=\S{16}))")
#: The value: up to the closing quote, or up to white space or the next parameter.  Quoted sentences are none.
VALUE = (r"(?:(?<=\")[^\"\s]++(?=\")|(?<=')[^'\s]++(?=')|(?<![\"'])[^\s\"'&,;<=]"
         r"[^\s\"'&,;<]*+(?:[&,;<](?![\w.-]+[=:]|/?\w+>|[\s\"']|$)[^\s\"'&,;<]*+)*+)")
#: Private keys in PEM form, with their end or as far as their lines go.
PEM = (r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:[^-]*+(?:-(?!----)[^-]*+){0,9}+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
       r"|(?:(?:\s|\\n)++[A-Za-z0-9+/=]{16,}+)++)")
WEB_TOKEN = r"eyJ[\w-]{10,}+\.[\w-]{10,}+\.[\w-]*+"
#: Runs of at least 20 characters that keys are made of, with "=" only as padding at the end.  A
#: run that names a secret and is assigned a value is no candidate, so it stands before its value.
RUN = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})(?!(?:\w*+[+/-])*+(?=\w*?" + NAMES + r")\w++[\"']?\s*[=:]\s*[^\s=])"
       r"[A-Za-z0-9+/_-]{20,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
#: A candidate, together with the name that it is assigned to.  All forms start where a word does.
CANDIDATE = rf"(?<![\w-])(?:{ASSIGNED}{VALUE}|{WEB_TOKEN}|{PEM}|{RUN})"
#: Values that are secrets by their form, wherever they stand.
KNOWN = (r"^(?:-----BEGIN |(?:AKIA|ASIA)[0-9A-Z]{16}$|gh[pousr]_\w{30}|github_pat_\w{20}|glpat-[\w-]{20}|xox[abeoprs]-[\w-]{10}"
         r"|[sr]k_live_\w{16}|AIza[\w-]{35}$|eyJ[\w-]+\.[\w-]+\.)")
#: Names that make even a short value a secret; "tokenizer" or "author" don't.
PLAIN_NAME = (r"(?i)(?:passw(?:or)?d|passphrase|pwd|secret|token|(?:api|access|private|secret|auth)[_-]?key|credentials?)"
              r"(?:[_-]?(?:key|value|\d+))?[\"']?\s*[:=]=*>?\s*[\"']?$")
SENT = r"(?i)\b(?:bearer|basic)\s+$"
ASSIGNED_END = NAMES + r"[\w-]*[\"']?\s*[:=]=*>?\s*[\"']?$|" + SENT
#: Placeholders, and code that fetches a value.
REFERENCE = r"^(?:\$?\{|\$\(|<.*>$|%[(s])"
CODE = r"[(\[{]|^\$|://|^[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)+$"
#: Characters kept on either side of a candidate.
BESIDE = 40
#: Findings that the forest is trained on, at most, and words in its dictionary.
SAMPLE_FINDINGS, DICTIONARY = 20_000, 300
TREES, TREE_DEPTH = 15, 4
MASK = "[SECRET]"

FEATURES = ["length", "transitions", "dictionary", "digits", "path", "named", "assigned", "quoted"]


def candidates(text: Column, path: Column) -> Column:
    """Candidates of a text: array<struct<value, before, after, path>>, in order."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    between = F.split(text, CANDIDATE, -1)
    parted = F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), lambda found: F.struct(
        found.alias("found"), F.regexp_extract(found, rf"^{ASSIGNED}(?=\S)", 0).alias("name")))
    return F.transform(parted, lambda p, i: F.struct(
        F.substr(p["found"], F.length(p["name"]) + 1).alias("value"),
        F.right(F.concat(F.get(between, i), p["name"]), F.lit(BESIDE)).alias("before"),
        F.left(F.get(between, i + 1), F.lit(BESIDE)).alias("after"), F.coalesce(path.cast("string"), F.lit("")).alias("path")))


def _features(c: Column, dictionary: list[str]) -> list[Column]:
    value, length = F.lower(c["value"]), F.length(c["value"]).cast("double")
    share = lambda pattern: 1 - F.length(F.regexp_replace(value, F.lit(pattern), F.lit(""))) / length
    runs = F.size(F.regexp_extract_all(c["value"], F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"), F.lit(0)))
    flag = lambda condition: F.when(condition, 1.0).otherwise(0.0)
    return [length, runs / length, share("|".join(dictionary)) if dictionary else F.lit(0.0), share("[0-9]+"),
            flag(c["path"].rlike("(?i)test|example|sample|doc")), flag(c["before"].rlike(NAMES + r"\W*$")),
            flag(c["before"].rlike(r"[=:]\s*[\"']?$")), flag(c["before"].rlike("[\"']$") & c["after"].rlike("^[\"']"))]


def decided_by_form(c: Column) -> Column:
    """True for known forms of keys, bearer tokens and short values of a secret's name, false for what can't be a secret by its own form, and null for what the forest must judge."""
    value, before = c["value"], c["before"]
    quoted = before.rlike("[\"']$")
    mixed = value.rlike("[A-Za-z]") & (value.rlike("[0-9]") | (quoted & value.rlike("[!@#$%^&*+?]")))
    fetched = value.rlike(REFERENCE) | (~quoted & value.rlike(CODE))
    short = F.length(value) < 20  # only the name makes it a candidate, so there is nothing left to judge
    return F.when(value.rlike(KNOWN), True).when(~mixed | fetched, False).when(before.rlike(SENT), True).when(short, before.rlike(PLAIN_NAME))


def label_by_assignment(c: Column) -> Column:
    """A label for findings that nobody has reviewed: 1 for a value that is assigned to a secret's name or sent as a bearer token, else 0."""
    return F.when(F.coalesce(decided_by_form(c), c["before"].rlike(ASSIGNED_END)), 1).otherwise(0)


class SecretForest:
    """Trees as nested (feature, threshold, lower, higher) with votes at the leaves, and the dictionary."""

    def __init__(self, trees: list, dictionary: list[str]):
        self.trees, self.dictionary = trees, dictionary

    def score(self, c: Column) -> Column:
        """Share of the trees that take a candidate for a secret."""
        features = F.array(*_features(c, self.dictionary))

        def vote(tree, x: Column) -> Column:
            if not isinstance(tree, tuple):
                return F.lit(float(tree))
            feature, threshold, lower, higher = tree
            return F.when(F.get(x, F.lit(feature)) <= threshold, vote(lower, x)).otherwise(vote(higher, x))

        if self.trees:
            # An array of one element names the features once for all trees.
            judged = F.get(F.transform(F.array(features), lambda x: sum((vote(t, x) for t in self.trees), F.lit(0.0)) / len(self.trees)), F.lit(0))
        else:
            judged = label_by_assignment(c).cast("double")
        form = decided_by_form(c)
        return F.when(form, 1.0).when(~form, 0.0).otherwise(judged)


def _tree(node):
    if node.subtreeDepth() == 0:
        return node.prediction()
    return node.split().featureIndex(), node.split().threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def train(findings: DataFrame, limit: int = SAMPLE_FINDINGS) -> SecretForest:
    """Train from findings with the columns value, before, after, path and label (1 for a secret, 0).

    About ``limit`` findings of each label, chosen by their hash, are used, but none that its form decides.
    The dictionary holds the words most frequent beside them.  Without findings of both labels
    ``label_by_assignment`` decides alone.  Findings are written below the checkpoint folder once, as all steps need them.
    """
    c = F.struct("value", "before", "after", "path")
    path = job_dir(findings.sparkSession, "secret_findings")
    findings.where(decided_by_form(c).isNull()).write.parquet(path)
    findings = findings.sparkSession.read.parquet(path)
    sizes = {r["label"]: r["count"] for r in findings.groupBy("label").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return SecretForest([], [])
    part = F.pmod(F.xxhash64("value", "before"), F.lit(1_000_000))
    share = F.when(F.col("label") == 1, int(1e6 * limit / sizes[1]) + 1).otherwise(int(1e6 * limit / sizes[0]) + 1)
    sample = findings.where(part < share)
    word = F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit("[a-z]{3,}"), F.lit(0)))
    dictionary = [r["word"] for r in sample.select(word.alias("word")).groupBy("word").count()
                  .orderBy(F.desc("count"), "word").limit(DICTIONARY).collect()]
    # Every split may use every feature, so no tree has to do without the words beside a value.
    rows = sample.select(array_to_vector(F.array(*_features(c, dictionary))).alias("features"), F.col("label").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=11, featureSubsetStrategy="all").fit(rows)
    return SecretForest([_tree(t._java_obj.rootNode()) for t in forest.trees], dictionary)


def unreviewed_findings(docs: DataFrame, text_col: str, path_col: str) -> DataFrame:
    """All candidates of a table, labelled by how they are assigned."""
    c = docs.select(F.explode(candidates(docs[text_col], docs[path_col])).alias("c"))
    return c.select("c.*", label_by_assignment(F.col("c")).alias("label"))


def find_secrets(text: Column, path: Column, forest: SecretForest) -> Column:
    """Secrets of a text: array<struct<value, before, score>>; empty for null and clean texts."""
    scored = F.transform(candidates(text, path), lambda c: F.struct(c["value"].alias("value"), c["before"].alias("before"), forest.score(c).alias("score")))
    return F.filter(scored, lambda c: c["score"] >= 0.5)


def mask_secrets(text: Column, secrets: Column) -> Column:
    """The text with every secret replaced by a mask where it stands; null stays null.

    A secret is replaced together with the characters before it, so equal text elsewhere isn't touched.
    """
    return F.aggregate(secrets, text, lambda held, s: F.replace(held, F.concat(s["before"], s["value"]), F.concat(s["before"], F.lit(MASK))))
