"""Personal data, secrets, licenses, quality counts and URL rules against plain versions of their definitions."""

import random
import re
import string
from collections import Counter

from signal_lake.llm import credentials, licenses, personal_data, quality, url_filter


def by_id(df, column):
    return {r.doc_id: r[column] for r in df.collect()}


def luhn(digits):
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else sum(divmod(2 * v, 10)) for i, v in enumerate(values)) % 10 == 0


def plain_private(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(k, *m.span()) for k, (p, good) in checks.items() for m in re.finditer(p, text) if good(m)]


def test_accounts_links_and_masks():
    # The account numbers and addresses are made up for the test.
    text = "IBAN: GB82 WEST 1234 5698 7654 32, account no. 12345678; see https://ann:pw@host.example/x or https://host.example/x"
    kinds = Counter(k for k, *_ in personal_data.find_spans(text))
    assert kinds["account"] == 2 and kinds["address"] == 1
    assert personal_data.mask_text("write to a.b@c.example now") == "write to <EMAIL> now"
    assert personal_data.mask_text("nothing here") == "nothing here"


def test_account_numbers_within_a_sentence():
    # The account numbers are made up for the test.
    accounts = lambda text: [text[s:e] for k, s, e in personal_data.find_spans(text) if k == "account"]
    assert accounts("account 12345678 is overdue") == ["12345678"]
    assert accounts("Konto 1234 5678 90 - bitte zahlen") == ["1234 5678 90"]
    assert accounts("acct: 12345678-and more") == ["12345678"]
    assert accounts("account 12345678 3rd reminder") == ["12345678"]
    assert accounts("account 12345678abc is a name") == accounts("account 12345 is short") == []
    assert personal_data.mask_text("account 12345678 is overdue") == "account <ACCOUNT> is overdue"


def test_accounts_in_common_wording():
    # The account numbers are made up for the test.
    accounts = lambda text: [text[s:e] for k, s, e in personal_data.find_spans(text) if k == "account"]
    assert accounts("my account number is 12345678") == ["12345678"]
    number = "GB82 WEST 1234 5698 7654 32"
    for text in (f"my IBAN is {number}.", f"The IBAN ({number})", f"{number} or {number} AND MORE"):
        assert set(accounts(text)) == {number}, text
    assert accounts("pay to GB82WEST12345698765432") == ["GB82WEST12345698765432"]
    assert accounts("part XY12 ABCD 1234 5698 7654 32 of the list") == []


def test_secrets_on_both_sides_of_a_cue():
    # The key is made up for the test.
    key = "wJa7rXUtnF3MIK7MDbNGbPxRf1CYzq9"
    novel = lambda text: [text[s:e] for k, s, e, _ in credentials.find_spans(text) if k == "novel"]
    for text in (f"{key} is the api token", f"{key} # webhook", "credential " + "and so on " * 30 + key, f"passphrase:\n{key}\n"):
        assert novel(text) == [key], text
    assert novel(f"{key}\n\nwebhook\n\n{key}") == []


def test_novel_strings_are_random_ones():
    # The key and the names are made up for the test.
    novel = lambda text: [text[s:e] for k, s, e, _ in credentials.find_spans(text) if k == "novel"]
    assert novel("use this bearer 9fKq27ZtXv81LmWp30Rb here") == ["9fKq27ZtXv81LmWp30Rb"]
    assert novel("the bearer abcdefghijklmnopqrstuvwxyz0123456789 here") == []
    assert novel("a plain 9fKq27ZtXv81LmWp30Rb without a cue") == []


def test_keys_with_few_digits_are_novel_and_names_are_not():
    # The keys are made up for the test.
    novel = lambda text: [text[s:e] for k, s, e, _ in credentials.find_spans(text) if k == "novel"]
    key = "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"
    assert novel(f"aws_secret_access_key = {key}") == [key]
    rng = random.Random(4)
    keys = ["".join(rng.choices(string.ascii_letters + "+/", k=32)) for _ in range(200)]
    assert sum(novel(f"the bearer {k} here") == [k] for k in keys) >= 195
    names = ["getUserAccountBalance", "/usr/local/share/ca-certificates/extra", "com.example.app.security.TokenProvider", "refresh_token_expires_in_seconds", "UsernamePasswordAuthenticationFilter"]
    assert [n for n in names if novel(f"the bearer {n} here") or novel(f"authorization: {n}")] == []


def test_dotted_capital_i_moves_nothing():
    # The account number and the key are made up for the test.
    text = "İ" * 200 + " IBAN: GB82 WEST 1234 5698 7654 32 or Mailto:ann.lee"
    assert [(k, text[s:e]) for k, s, e in personal_data.find_spans(text) if k in ("account", "address")] == [("address", "Mailto:ann.lee"), ("account", "GB82 WEST 1234 5698 7654 32")]
    text = "İ" * 200 + " the BEARER 9fKq27ZtXv81LmWp30Rb here"
    assert [text[s:e] for _, s, e, _ in credentials.find_spans(text)] == ["9fKq27ZtXv81LmWp30Rb"]


def test_random_part_late_in_a_long_string():
    # The key is made up for the test.
    key = "".join(random.Random(8).choices(string.ascii_letters + string.digits, k=1000))
    found = lambda text: [(k, s, e) for k, s, e, _ in credentials.find_spans(text)]
    assert found("the bearer " + "x" * 6000 + key) == [("novel", 11, 7011)]
    assert found("the bearer " + "/usr/local/share" * 500) == []


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_license_templates():
    known = licenses.automaton((("x", "grant [of rights] to <2> holders", False),))
    accepted = lambda text: licenses.scan_text(text, known)["labels"] == ["x"]
    assert accepted("Grant to holders") and accepted("a grant of rights, to all the holders")
    assert not accepted("grant of to holders") and not accepted("grant to one two three holders")


def test_licenses_need_their_whole_wording():
    # Shortened and changed license texts are made up for the test.
    known = licenses.automaton(tuple((label, wording, False) for label, wording in licenses.TEMPLATES))
    labels = lambda text: licenses.scan_text(text, known)["labels"]
    grant = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
        whom the Software is furnished to do so"""
    notice = """, subject to the following conditions: The above copyright notice and this permission notice shall be included in
        all copies or substantial portions of the Software."""
    disclaimer = """ THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
        COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    assert labels(grant + notice + disclaimer) == ["mit"]
    assert labels(grant + "." + disclaimer) == labels(grant + notice + " The Software shall be used for Good, not Evil." + disclaimer) == labels(grant + notice) == []
    assert labels("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:") == []
    bsd = dict(licenses.TEXTS)["bsd"]
    assert labels(re.sub(r"<\d+>", "the holder", re.sub(r"\[+[^\]]*\]+|\]", "", bsd))) == ["bsd"]


def test_url_rules_equal_plain_rules(spark):
    urls = [
        None, "", "no scheme", "http://", "https://Example.COM/en/1?x#y", "http://www.example.com/en/", "http://a.www.example.com/en/2", "http://example.com",
        "http://a.net/es/1", "http://a.net/fr", "http://b.org/x/a.com/y", "http://casino-spam.org/", "http://notexample.com/en/", "ftp://x://y.com/z", "http://é.net/fr/ü",
        "http://b.org/" + "a/" * 5000, "http://b.org/?://a.com/",
    ]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(2)
    found = {r.page_id: r for r in url_filter.judge(rows).collect()}
    for i, url in enumerate(urls):
        rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [r for r in url_filter.RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        best = max(fits, key=len, default=None)
        row = found[i]
        assert (row.host, row.path, row.rule) == (host, path, best), url
        assert row.verdict == (url_filter.RULES[best] if best else "block" if "casino" in host else "allow")


def test_blocked_words_in_bare_hosts_and_paths(spark):
    urls = {
        "https://free-casino.org": "block", "https://free-casino.org?x=1": "block", "https://free-casino.org/": "block", "http://b.org/casino/": "block",
        "http://b.org/a/my-casino.html": "block", "http://b.org/a?casino": "allow", "http://b.org": "allow", "http://a.com/casino": "allow", "casino": "allow",
    }
    verdicts = lambda **how: {r.url: r.verdict for r in url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), **how).collect()}
    assert verdicts() == urls
    assert verdicts(rules={}, blocked=("*casino*/**",))["https://free-casino.org"] == "block"
    assert set(verdicts(rules={}, blocked=()).values()) == {"allow"}
