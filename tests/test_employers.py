"""Company names that stand for one employer, and employers shared by sectors."""

import random
import string

from jobsight.operators import employers


def test_spellings_of_one_employer(spark, postings):
    names = ["Acme Pte. Ltd.", "ACME  LTD", "acme", "Acme 2 Ltd", "Northern Lights", "Northen Lights Pte Ltd", "Northern Light",
             "Sights", "Lights", "Route 66 Logistics", "Route 67 Logistics", "Pte. Ltd.", "S & Co", None, "***"]
    names += ["acme", "Northern Lights"]
    got = {r.company_std: (r.n, r.employer, r.employer_n) for r in employers.company_variants(postings(*({"postedCompany_name": n} for n in names))).collect()}
    assert got == {
        "ACME PTE. LTD.": (1, "ACME", 4),
        "ACME LTD": (1, "ACME", 4),
        "ACME": (2, "ACME", 4),
        "ACME 2 LTD": (1, "ACME 2 LTD", 1),
        "NORTHERN LIGHTS": (2, "NORTHERN LIGHTS", 4),
        "NORTHEN LIGHTS PTE LTD": (1, "NORTHERN LIGHTS", 4),
        "NORTHERN LIGHT": (1, "NORTHERN LIGHTS", 4),
        "SIGHTS": (1, "SIGHTS", 1),
        "LIGHTS": (1, "LIGHTS", 1),
        "ROUTE 66 LOGISTICS": (1, "ROUTE 66 LOGISTICS", 1),
        "ROUTE 67 LOGISTICS": (1, "ROUTE 67 LOGISTICS", 1),
        "PTE. LTD.": (1, "PTE. LTD.", 1),
        "S AND CO": (1, "S AND CO", 1),
    }


def one_letter_apart(a, b):
    """Whether replacing, adding or removing one letter turns one name into the other."""
    if len(a) == len(b):
        differing = [(x, y) for x, y in zip(a, b) if x != y]
        return len(differing) == 1 and "".join(differing[0]).isalpha()
    short, long = sorted((a, b), key=len)
    return any(long[i].isalpha() and long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_links_connect_all_cores_one_letter_apart(spark):
    rng = random.Random(4)
    cores = set()
    for _ in range(40):
        core = "".join(rng.choices(string.ascii_uppercase[:4] + "12", k=rng.randint(9, 12)))
        for _ in range(6):
            at = rng.randrange(len(core))
            core = core[:at] + rng.choice(["", "A", "B", "1", core[at] + "C"]) + core[at + 1 :]
            cores.add(core)
    links = employers.core_links(spark.createDataFrame([(c,) for c in cores], "core string")).collect()
    groups = {c: c for c in cores}

    def join(a, b):
        old, new = groups[a], groups[b]
        groups.update({c: new for c, g in groups.items() if g == old})

    for a, b in links:
        join(a, b)
    found = {(a, b) for a in cores for b in cores if groups[a] == groups[b]}
    groups.update({c: c for c in cores})
    long = [c for c in cores if len(c) >= 10]
    for a in long:
        for b in long:
            if a != b and one_letter_apart(a, b):
                join(a, b)
    assert found == {(a, b) for a in cores for b in cores if groups[a] == groups[b]}


def test_employers_that_sectors_share(spark, postings):
    rows = [("1", "Acme"), ("2", "ACME "), ("2", "acme"), ("3", "B & C"), ("4", "b and c"), ("5", None), (None, "Acme"), ("6", "Dot")]
    jobs = postings(*({"metadata_jobPostId": i, "postedCompany_name": c} for i, c in rows))
    links = [("1", "Law"), ("2", "IT"), ("3", "Law"), ("4", "Law"), ("5", "IT"), ("6", "IT"), (None, "Art")]
    got = employers.shared_employers(jobs, spark.createDataFrame(links, "job_id string, sector string")).collect()
    assert [tuple(r) for r in got] == [("IT", "Law", 2, 2, 1, 1 / 3)]
