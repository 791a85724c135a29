"""Test asset change impact and link repair against hand-computed results."""

from siteloom.plans.publishing import asset_change_impact
from tests.support.tables import (
    START_TIME,
    assert_same_rows,
    ms,
    site_files,
    write_tables,
)


def test_asset_change_impact_uses_latest_page_versions(spark, tmp_path):
    stylesheet_link = "<link href=main.css>"
    published = {
        **dict.fromkeys(
            ["kept.html", "deleted.html", "rewritten.html"], stylesheet_link
        ),
        "main.css": "@import 'middle.css'; @import 'idle.css';",
        "middle.css": "@import 'deep.css';",
        "deep.css": "@import 'dropped.css';",
        "p.png": None,
    }
    changed_files = {
        "deleted.html": None,
        "new.html": stylesheet_link,
        "rewritten.html": "<img src=p.png>",
    }
    changed_files |= {
        "deep.css": "@import 'added.css';",
        "added.css": "",
        "dropped.css": "",
        "p.png": None,
    }
    changed_at = START_TIME + ms(1)
    changes = [
        {
            "change_id": n,
            "site_id": 1,
            "path": path,
            "changed_at": changed_at,
            "content": content,
        }
        | {"change_kind": "delete" if content is None else "put"}
        for n, (path, content) in enumerate(changed_files.items())
    ]
    tables = write_tables(
        tmp_path, site_files=site_files(published), file_changes=changes
    )
    imported_assets = [("deep.css", changed_at, 2), ("added.css", changed_at, 3)]
    expected = [
        (1, page, *asset)
        for page in ("kept.html", "new.html")
        for asset in imported_assets
    ]
    assert_same_rows(
        asset_change_impact(spark, tables.folder),
        [*expected, (1, "rewritten.html", "p.png", changed_at, 0)],
    )
