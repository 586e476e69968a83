"""Pure-Python reference implementation of the warehouse logic, used to verify the Spark jobs."""

import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from email.utils import parsedate_to_datetime
from itertools import count, takewhile
from xml.dom import minidom
from xml.parsers.expat import ExpatError


def _children(node, name):
    elements = (
        child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE
    )
    return [
        child for child in elements if child.tagName == name and not child.namespaceURI
    ]


def _get_child_text(item, name):
    for child in _children(item, name):
        leading_nodes = takewhile(
            lambda node: node.nodeType != node.ELEMENT_NODE, child.childNodes
        )
        return "".join(
            node.data
            for node in leading_nodes
            if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
        )
    return None


def parse_items(feed_xml):
    """Return a feed's (guid, pub_date, description) items, or None if the XML is malformed."""
    try:
        root = minidom.parseString(feed_xml).documentElement
    except ExpatError:
        return None
    items = [
        item
        for channel in _children(root, "channel")
        for item in _children(channel, "item")
    ]
    return [
        tuple(
            _get_child_text(item, name) for name in ("guid", "pubDate", "description")
        )
        for item in items
    ]


def parse_pub_date(pub_date, tz=UTC):
    for parse in (
        datetime.fromisoformat,
        lambda text: parsedate_to_datetime(
            re.sub(r"([+-]\d\d):(\d\d)$", r"\1\2", text)
        ),
    ):
        try:
            parsed = parse((pub_date or "").strip())
        except ValueError:
            continue
        return parsed.astimezone(tz) if parsed.tzinfo else parsed.replace(tzinfo=tz)
    return None


def parse_source(file_name):
    return file_name.removesuffix(".xml").split("_")[1]


def parse_fetch_time(file_name):
    return datetime.fromtimestamp(int(file_name.split("_")[0]), UTC)


def tokenize(text):
    return tuple(word.upper() for word in re.findall(r"(?:[^\W_]|-)+", text))


def make_dictionary_tagger(gazetteer):
    entities_by_form = defaultdict(set)
    for surface_form, name, entity_type in gazetteer:
        if None not in (surface_form, name, entity_type):
            entities_by_form[tokenize(surface_form)].add((name, entity_type))
    max_words = max(map(len, entities_by_form))

    def tag(text):
        words = tokenize(text)
        spans = (
            (a, b)
            for a in range(len(words))
            for b in range(a + 1, min(a + max_words, len(words)) + 1)
        )
        matches = [(a, b) for a, b in spans if words[a:b] in entities_by_form]
        maximal_matches = [
            (a, b)
            for a, b in matches
            if not any(c <= a and b <= d and d - c > b - a for c, d in matches)
        ]
        return {
            entity
            for a, b in maximal_matches
            for entity in entities_by_form[words[a:b]]
        }

    return tag


def build_stage_rows(files, gazetteer, tz=UTC):
    """Build (news_datetime, news_src, news_uid, entity_nm, entity_type, file_name, item_no) rows from feed files."""
    tag = make_dictionary_tagger(gazetteer)
    return [
        (
            parse_pub_date(pub_date, tz),
            parse_source(file_name),
            guid or None,
            name,
            entity_type,
            file_name,
            item_no,
        )
        for file_name, feed_xml in files
        for item_no, (guid, pub_date, description) in enumerate(
            parse_items(feed_xml) or [], 1
        )
        if description
        and guid is not None
        and len(guid) <= 255
        and parse_pub_date(pub_date)
        for name, entity_type in tag(description)
    ]


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


class ReferenceWarehouse:
    """In-memory warehouse built from an export's tables, including both marts."""

    def __init__(self, tables):
        self.news = {
            news_id: (day, source, uid)
            for news_id, day, _, source, uid in tables["news"]
        }
        self.entity = {
            entity_id: (name, entity_type)
            for entity_id, name, _, entity_type in tables["entity"]
        }
        self.links = {link[:2] for link in tables["news_x_entity"]}
        self.sources = {row[0] for row in tables["ref_news_src"]}
        self.types = {row[0] for row in tables["ref_entity_type"]}
        self.exceptions = {
            (name.upper(), entity_type)
            for name, _, entity_type in tables["ref_exceptions"]
        }
        self.synonyms = defaultdict(list)
        for synonym, target, _ in tables["ref_synonyms"]:
            self.synonyms[synonym.upper()].append(target.upper())
        self._ids = count(2**50)
        self.daily = self._counts()
        self.statistics = {
            day: self._ranked(day) for _, day, _, _ in self._one_key_per_day()
        }

    def _one_key_per_day(self):
        return {key[1]: key for key in self.daily}.values()

    def load(self, stage_rows):
        """Load staging rows as one batch and return the news and entity attributes of each new link."""
        known_names = {
            (name.upper(), entity_type)
            for name, entity_type in self.entity.values()
            if name is not None
        }
        staged_names = {
            (row[3].upper(), row[4])
            for row in stage_rows
            if row[3] is not None and len(row[3]) <= 50
        }
        for name, entity_type in staged_names - known_names - self.exceptions:
            if entity_type in self.types and name not in self.synonyms:
                self.entity[next(self._ids)] = name, entity_type
        existing_uids = {uid for _, _, uid in self.news.values()} - {None}
        for key in {
            (row[0].date(), row[1], row[2])
            for row in stage_rows
            if row[0] and row[1] in self.sources
        }:
            if key[2] not in existing_uids:
                self.news[next(self._ids)] = key

        by_uid = defaultdict(list)
        by_name = defaultdict(list)
        batch_links = set()
        for news_id, (_, _, uid) in self.news.items():
            by_uid[uid].append(news_id)
        for entity_id, key in self.entity.items():
            by_name[key].append(entity_id)
        for _, _, uid, name, entity_type, *_ in stage_rows:
            if (
                None not in (uid, name, entity_type)
                and (name.upper(), entity_type) not in self.exceptions
            ):
                for target in self.synonyms.get(name.upper(), [name.upper()]):
                    batch_links |= {
                        (news_id, entity_id)
                        for news_id in by_uid[uid]
                        for entity_id in by_name[target, entity_type]
                    }
        new_links = batch_links - self.links
        self.links |= new_links
        return [
            (*self.news[news_id], *self.entity[entity_id])
            for news_id, entity_id in new_links
        ]

    def _counts(self):
        excluded_names = {name for name, _ in self.exceptions}
        ids_by_name = defaultdict(list)
        counts = Counter()
        for entity_id, (name, _) in self.entity.items():
            ids_by_name[name].append(entity_id)
        for news_id, entity_id in self.links:
            name, entity_type = self.entity.get(entity_id, (None, None))
            if news_id in self.news and entity_type is not None:
                targets = [
                    target
                    for target_name in self.synonyms.get(name, [])
                    for target in ids_by_name[target_name]
                ] or [entity_id]
                counts.update(
                    (target, *self.news[news_id][:2], entity_type)
                    for target in targets
                    if self.entity[target][0] not in excluded_names
                )
        return counts

    def _ranked(self, day):
        totals = defaultdict(Counter)
        for (
            entity_id,
            news_date,
            source,
            entity_type,
        ), mention_count in self.daily.items():
            for lookback in (0, 7, 30):
                if 0 <= (day - news_date).days <= lookback:
                    totals[lookback, source, entity_type][entity_id] += mention_count

        def get_count_and_dense_rank(counts, entity_id):
            return counts[entity_id], len(
                {other for other in counts.values() if other >= counts[entity_id]}
            )

        return [
            (
                entity_id,
                source,
                entity_type,
                *(
                    value
                    for lookback in (0, 7, 30)
                    for value in get_count_and_dense_rank(
                        totals[lookback, source, entity_type], entity_id
                    )
                ),
            )
            for entity_id, news_date, source, entity_type in self.daily
            if news_date == day
        ]

    def refresh(self, today):
        days = [today - timedelta(days=offset) for offset in range(3)]
        self.recount(days, days)

    def recount(self, count_days, rank_days):
        unchanged = {
            key: mention_count
            for key, mention_count in self.daily.items()
            if key[1] not in count_days
        }
        self.daily = unchanged | {
            key: mention_count
            for key, mention_count in self._counts().items()
            if key[1] in count_days
        }
        self.statistics |= {day: self._ranked(day) for day in rank_days}

    def named_statistics(self, start_date, end_date):
        rows_in_range = (
            (day, row)
            for day, day_rows in self.statistics.items()
            if start_date <= day <= end_date
            for row in day_rows
        )
        return [(day, self.entity[row[0]][0], *row[1:]) for day, row in rows_in_range]

    def control_totals(self):
        news_with_uid = {
            news_id: (day, source)
            for news_id, (day, source, uid) in self.news.items()
            if uid is not None
        }
        link_counts = Counter(news_with_uid.get(news_id) for news_id, _ in self.links)
        mention_counts = Counter(key[1:3] for key in Counter(self.daily).elements())
        stats_counts = Counter(
            (day, row[1])
            for day, day_rows in self.statistics.items()
            for row in day_rows
        )
        return [
            (*key, news_count, link_counts[key], mention_counts[key], stats_counts[key])
            for key, news_count in Counter(news_with_uid.values()).items()
        ]
