from functools import cache

from tests.brute_force.data import group_by_key


def is_complete(row):
    return all(
        field and field.strip(" \t") for field in (row.repo, row.git_ref, row.file_path)
    )


def manifest_entry_url(row):
    return (
        f"https://raw.example/{row.repo}/{row.git_ref.split('/')[-1]}/{row.file_path}"
    )


def saved_file_url(file):
    return f"{file.remote_path}/{file.fname}"


def _decode_or_none(body):
    try:
        return body.decode()
    except UnicodeDecodeError:
        return None


@cache
def responses(data):
    """Map each URL to the ``(fetched_at, http_status, text)`` of its latest response with a non-null body."""
    rows_with_body = sorted(
        (row for row in data.fetch_log if row.body is not None),
        key=lambda r: (r.fetched_at, r.fetch_id),
    )
    return {
        row.url: (row.fetched_at, row.http_status, _decode_or_none(row.body))
        for row in rows_with_body
    }


def get_fetch_result(data, url, success_outcome):
    """Return ``(http_status, text, outcome)`` for the latest response from ``url``."""
    if url not in responses(data):
        return None, None, "missing"
    _, status, text = responses(data)[url]
    return status, text, "undecodable" if text is None else success_outcome


def read_manifest(data):
    for row in data.manifest_rows:
        yield row.ftype, row.repo or None, row.git_ref or None, row.file_path or None, is_complete(
            row
        )


def file_catalog(data):
    entry_ids_by_file = group_by_key(
        ((row.ftype, manifest_entry_url(row)), row.entry_id)
        for row in data.manifest_rows
        if is_complete(row)
    )
    return [
        (min(ids), ftype, url, *url.rsplit("/", 1), len(ids))
        for (ftype, url), ids in entry_ids_by_file.items()
    ]


def latest_responses(data):
    fetch_ids_by_url = group_by_key((row.url, row.fetch_id) for row in data.fetch_log)
    return [
        (url, *response, len(set(fetch_ids_by_url[url])))
        for url, response in responses(data).items()
    ]


def attach_content(data):
    return [
        (
            f.file_id,
            f.ftype,
            saved_file_url(f),
            *get_fetch_result(data, saved_file_url(f), "saved"),
        )
        for f in data.build_files
    ]


def crawl_corpus(data):
    return [
        (file_id, ftype, url, *get_fetch_result(data, url, "saved"))
        for file_id, ftype, url, *_ in file_catalog(data)
    ]


def read_corpus(data):
    files = (
        file
        for file in data.build_files
        if file.file_text and file.ftype in ("Dockerfile", "Requirements")
    )
    return [
        (file.file_id, file.ftype, file.file_text, len(file.file_text.encode()))
        for file in files
    ]


def corpus_refresh_upsert(data):
    oldest_first = sorted(
        data.build_files, key=lambda file: (file.saved_at, file.file_id)
    )
    corpus = {
        (file.ftype, saved_file_url(file)): (file.file_text, file.saved_at, "kept")
        for file in oldest_first
    }
    for _, ftype, url, *_ in file_catalog(data):
        fetched_at, status, text = responses(data).get(url, (None, None, None))
        if status != 200 or text is None:
            continue
        if (ftype, url) not in corpus:
            corpus[ftype, url] = text, fetched_at, "inserted"
        elif fetched_at > corpus[ftype, url][1] and text != corpus[ftype, url][0]:
            corpus[ftype, url] = text, fetched_at, "updated"
    return [(*file_key, *state) for file_key, state in corpus.items()]
