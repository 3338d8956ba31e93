"""Folder scans of saved page files, with awkward names, empty and hidden files."""

import os

from feedlens.sources import files


def write(root, kind, name, text):
    os.makedirs(os.path.join(root, kind), exist_ok=True)
    with open(os.path.join(root, kind, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_scan_and_listing(spark, scratch):
    # Made-up files for the test, with awkward names, an empty and two hidden files.
    root = f"{scratch}/pages"
    write(root, "standings", "a b+c?d=1&e.html", "<p>line one</p>\nline two\n")
    write(root, "standings", "p%41q.html", "x")
    write(root, "scores", "naïve.html", "Čo ñ")
    write(root, "scores", "empty.html", "")
    write(root, "scores", ".DS_Store", "junk")
    write(root, "scores", "_notes.txt", "junk")
    write(root, "scores/07", "below.html", "y")
    scan = {(r.kind, r.file_name): r.html for r in files.html_file_scan(spark, root).collect()}
    assert scan == {
        ("standings", "a b+c?d=1&e.html"): "<p>line one</p>\nline two\n",
        ("standings", "p%41q.html"): "x",
        ("scores", "naïve.html"): "Čo ñ",
        ("scores", "below.html"): "y",
    }
    listing = {(r.kind, r.file_name): r.length for r in files.page_file_listing(spark, root).collect()}
    assert listing == {
        ("standings", "a b+c?d=1&e.html"): len("<p>line one</p>\nline two\n".encode()),
        ("standings", "p%41q.html"): 1,
        ("scores", "naïve.html"): len("Čo ñ".encode()),
        ("scores", "empty.html"): 0,
        ("scores", "below.html"): 1,
    }
