"""Substring search over board players' names, using an n-gram inverted index.

Comparing every search text with every name would be quadratic. A name can only contain a text if it
contains all of the text's n-grams, so each text is joined to the names that contain its rarest
n-gram, and only those candidates are verified. No match is missed, for any text or name length.

Most leagues have the same players on their boards, and popular searches repeat across leagues. Each
text is therefore matched once per player list, and the final join fans the result out to leagues.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, expr

from rosterlab.functions.text import grams, search_text
from rosterlab.operators.joins import Dimension, fan_out_join
from rosterlab.operators.ranking import first
from rosterlab.sources.buckets import BucketedTable
from rosterlab.sources.scratch import materialize

SEARCH_KEY = ("league_id", "search_text")

# Names are indexed at each of these sizes; a search text uses the largest that fits its length.
_NGRAM_SIZES = (1, 2, 3, 4, 8, 16)
_GRAM = ["list_id", "gram"]
_TEXT = ["list_id", "search_text"]


def extract_name_searches(commands: DataFrame) -> DataFrame:
    """Materialize the distinct `league_id`, `search_text` pairs for the names in `commands`."""
    raw_names = commands.select("league_id", "name_text").distinct()
    searches = raw_names.selectExpr(
        "league_id", f"{search_text('name_text')} AS search_text"
    )
    return materialize(searches.filter("search_text IS NOT NULL").distinct())


def search(searches: DataFrame, board: DataFrame) -> DataFrame:
    """Return, per search, the league's board rows whose name contains the literal search text."""
    index = NameIndex(board)
    keyed_searches = materialize(index.lists.join_to(searches, ["league_id"]))
    matches = materialize(index.players(keyed_searches.select(_TEXT).distinct()))
    return fan_out_join(keyed_searches, matches, _TEXT).select(*SEARCH_KEY, "player.*")


def resolve_names(searches: DataFrame, board: DataFrame) -> DataFrame:
    """Return one row per search: resolved to a player, no match, or ambiguous with its candidates.

    An exact match has no priority over a substring match. If the candidates are not needed,
    `NameIndex` gives the same results without listing the matches.
    """
    index = NameIndex(board)
    # A league without a board maps to the empty player list, whose id is 0.
    keyed_searches = materialize(
        index.lists.join_to(searches, ["league_id"], "left").fillna({"list_id": 0})
    )
    texts = keyed_searches.select(_TEXT).distinct()
    matches = materialize(
        index.players(texts)
        .unionByName(texts, allowMissingColumns=True)
        .groupBy(*_TEXT)
        .agg(
            expr("count(player) AS n"),
            expr("min(player.gsis_id) AS gsis_id"),
            expr("min(player.position) AS position"),
            expr("sort_array(collect_list(player.display_name)) AS names"),
        )
    )
    return fan_out_join(keyed_searches, matches, _TEXT).selectExpr(
        *SEARCH_KEY,
        "CASE WHEN n = 1 THEN 'resolved' WHEN n > 1 THEN 'ambiguous' ELSE 'no_match' END AS status",
        "coalesce(n, 0) AS n_matches",
        "IF(n = 1, gsis_id, NULL) AS gsis_id",
        "IF(n = 1, position, NULL) AS position",
        "IF(n > 1, names, array()) AS candidates",
    )


class NameIndex:
    """An n-gram index for finding or counting the board players that match a search text.

    Boards with the same players are deduplicated into one player list. Counting matches needs no
    candidate join when the text is itself an indexed n-gram, as is any text up to four characters.
    Set `reusable` if the index is queried repeatedly: its n-grams are then stored in bucketed
    tables, and a search reads only the relevant buckets.

    Attributes:
        lists: The `list_id` of every league that has a board.
    """

    def __init__(self, board: DataFrame, reusable: bool = False) -> None:
        players = board.selectExpr(
            "league_id",
            "struct(gsis_id, position, display_name) AS player",
            "lower(display_name) AS name",
            "xxhash64(gsis_id, position, display_name) AS entry",
        )
        list_id = bit_xor("entry").alias("list_id")
        self.lists = Dimension(players.groupBy("league_id").agg(list_id))
        canonical_leagues = self.lists.rows.groupBy("list_id").agg(
            F.min("league_id").alias("league_id")
        )
        entries = Dimension(canonical_leagues, self.lists.is_small).join_to(
            players, ["league_id"]
        )
        self._entries = materialize(entries.drop("league_id"))
        self._stored = None
        if reusable:
            postings = BucketedTable(
                _explode_name_ngrams(self._entries.drop("player")), _GRAM
            )
            self._stored = postings, BucketedTable(
                _count_entries(postings.rows, _GRAM), _GRAM
            )

    def players(self, texts: DataFrame) -> DataFrame:
        """Return every matching `player` for each distinct `list_id`, `search_text`."""
        postings, rarest = self._leads(texts)
        search_grams = Dimension(rarest.rows.drop("entry"), rarest.is_small)
        matched = _tested(postings, search_grams, _GRAM).select(*_TEXT, "entry")
        return matched.join(self._entries, ["list_id", "entry"]).select(
            *_TEXT, "player"
        )

    def matches(self, texts: DataFrame) -> Dimension:
        """Return `n_matches` for each distinct `list_id`, `search_text` with at least one match.

        `gsis_id` and `position` are populated only if exactly one player matches.
        """
        postings, rarest = self._leads(texts)
        longer_texts = Dimension(
            rarest.rows.filter("gram != search_text").drop("entry"), rarest.is_small
        )
        exact_gram_counts = rarest.rows.filter("gram = search_text").drop("gram")
        match_counts = _count_entries(
            _tested(postings, longer_texts, _GRAM), _TEXT
        ).unionByName(exact_gram_counts)
        joined = Dimension(match_counts, rarest.is_small).join_to(
            self._entries, ["list_id", "entry"]
        )
        player_exprs = [
            f"IF(count = 1, player.{name}, NULL) AS {name}"
            for name in ("gsis_id", "position")
        ]
        return Dimension(
            joined.selectExpr(*_TEXT, "count AS n_matches", *player_exprs),
            rarest.is_small,
        )

    def _leads(self, texts: DataFrame) -> tuple[DataFrame, Dimension]:
        """Return the postings for the texts' n-grams, and each text's rarest indexed n-gram.

        The latter includes the `_count_entries` columns, and omits texts with no indexed n-gram.
        """
        text_grams = Dimension(_explode_search_ngrams(texts))
        postings, counts = self._look_up(text_grams.hinted.select(_GRAM))
        rarest = first(text_grams.join_to(counts, _GRAM), _TEXT, ["count", "gram"])
        return postings, Dimension(materialize(rarest), text_grams.is_small)

    def _look_up(self, search_grams: DataFrame) -> Sequence[DataFrame]:
        """Return the postings for `search_grams` and their per-gram `_count_entries` result."""
        if self._stored:
            return [table.matching(search_grams) for table in self._stored]
        all_postings = _explode_name_ngrams(self._entries.drop("player"))
        postings = materialize(all_postings.join(search_grams, _GRAM, "left_semi"))
        return postings, _count_entries(postings, _GRAM)


def _ngram_sizes_expr(text: str) -> str:
    return f"filter(array{_NGRAM_SIZES}, width -> width <= length({text}))"


def _explode_search_ngrams(texts: DataFrame) -> DataFrame:
    """Explode `search_text` into one row per `gram`, using the largest n-gram size that fits."""
    with_width = texts.selectExpr(
        "*", f"array_max({_ngram_sizes_expr('search_text')}) AS width"
    )
    return with_width.selectExpr(
        "* EXCEPT (width)", f"explode({grams('search_text', 'width')}) AS gram"
    )


def _explode_name_ngrams(names: DataFrame) -> DataFrame:
    """Explode `name` into one row per `gram`, for every n-gram size."""
    with_width = names.selectExpr("*", f"explode({_ngram_sizes_expr('name')}) AS width")
    return with_width.selectExpr(
        "* EXCEPT (width)", f"explode({grams('name', 'width')}) AS gram"
    )


def _count_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `count` of entries and the minimum `entry` per key."""
    return entries.groupBy(*keys).agg(
        count("*").alias("count"), F.min("entry").alias("entry")
    )


def _tested(name_grams: DataFrame, texts: Dimension, on: list[str]) -> DataFrame:
    """Join search texts to candidate names by n-gram, and keep names that contain the full text.

    `texts` is broadcast if small and salted otherwise, so a common n-gram does not cause skew.
    """
    return texts.join_to(name_grams, on).filter("contains(name, search_text)")
