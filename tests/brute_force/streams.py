from datetime import timedelta

from tests.brute_force import crawl, extraction, graph, inference, mining
from tests.brute_force.data import group_by_key


def stream_extract_baskets(data):
    saved_at = {file.file_id: file.saved_at for file in data.build_files}
    return [
        (file_id, ftype, saved_at[file_id], tokens)
        for file_id, ftype, tokens in extraction.extract_baskets(data)
    ]


def stream_weekly_item_support(data):
    rows_by_week = group_by_key(
        (row.logged_at.date() - timedelta(row.logged_at.weekday()), row)
        for row in data.install_baskets
    )
    for week, rows in rows_by_week.items():
        baskets = mining.to_token_sets(rows)
        yield from (
            (week, token, len(positions), len(positions) / len(baskets))
            for token, positions in mining.build_inverted_index(baskets).items()
        )


def stream_pair_rules(data):
    rules = mining.association_rules(data)
    return [
        (*antecedent, *consequent, freq, *metrics)
        for antecedent, consequent, freq, _, *metrics in rules
        if len(antecedent) == 1
    ]


def stream_fetch_match(data):
    successful_fetches = (
        row for row in data.fetch_log if row.http_status == 200 and row.body is not None
    )
    fetch_times_by_url = group_by_key(
        (row.url, row.fetched_at) for row in successful_fetches
    )
    for row in filter(crawl.is_complete, data.manifest_rows):
        url, deadline = crawl.manifest_entry_url(row), row.listed_at + timedelta(
            hours=24
        )
        first_fetched_at = min(
            (
                time
                for time in fetch_times_by_url[url]
                if row.listed_at <= time <= deadline
            ),
            default=None,
        )
        yield row.entry_id, url, first_fetched_at, first_fetched_at is None


def stream_registry_upsert(data):
    return [
        (key, name, n_files, n_files > 0, time)
        for key, (name, n_files, time) in graph.registry(data).items()
    ]


def stream_infer_environments(data):
    return inference.infer_environments(data)
