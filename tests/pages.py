"""Hand-built listing and detail pages (all values made up for the tests)."""

import datetime as dt

T0 = dt.datetime(2015, 5, 1, 8, 0, 0)


def listing_page(total, cards):
    """cards: (title_text, href, locations_title) triples; None leaves a part out."""
    arts = []
    for title, href, locs in cards:
        a = "" if title is None else f'<a class="text" href="{href}">{title}</a>' if href is not None else f'<a class="text">{title}</a>'
        loc = "" if locs is None else f'<div><p title="{locs}">x</p></div>'
        arts.append(f'<article><table><tr><td class="jobDesActive">{a}</td><td class="location">{loc}</td></tr></table></article>')
    inp = "" if total is None else f'<input id="totalPageNum" value="{total}"/>'
    return f"<html><body><form>{inp}</form>{''.join(arts)}</body></html>"


def detail_page(
    title=" Data Engineer (Senior) ",
    posting="Posting Date: 26-May-2015",
    closing="Closing Date: 25-Jun-2015",
    job_id=" JOB-0000000001 ",
    description='<p>Build <b>data</b> &amp; reporting tools.</p>',
    requirements="<p>SQL and Python</p>",
    categories=(" Engineering ", "Analytics"),
    industry=" Logistics ",
    emp_types=("Contract", "Full Time"),
    salary=("$4000", "to", "$6000"),
    levels=("Executive", "Manager"),
    vacancies=" 2 ",
):
    h3 = "" if title is None else f"<h3>{title}</h3>"
    ps = "".join(f"<p>{p}</p>" for p in (posting, closing, job_id) if p is not None)
    desc = "" if description is None else f'<div id="divMainJobDescription">{description}</div>'
    req = "" if requirements is None else f'<div id="divMainSkillsRequired">{requirements}</div>'
    cats = "".join(f"<li><span>{c}</span></li>" for c in categories)
    ind = "" if industry is None else f"<span>{industry}</span>"
    emps = "".join(f"<li><span>{e}</span></li>" for e in emp_types)
    sal = "".join(f"<span>{s}</span>" for s in salary)
    lev = "".join(f"<li><span>{v}</span></li>" for v in levels)
    vac = "" if vacancies is None else f'<span class="text">{vacancies}</span>'
    return (
        "<html><head><script>var s = \"</div>\";</script></head><body>"
        f'<div class="jobDes">{h3}<div>{ps}</div></div>{desc}{req}'
        '<div class="jd_contentRight">'
        "<dl><dd><span>Example Ltd</span></dd></dl>"
        f"<dl><dd><ul>{cats}</ul></dd></dl>"
        f"<dl><dd>{ind}</dd></dl>"
        f"<ul>{emps}</ul><ul><li><span>9am to 6pm</span></li></ul><ul><li><span>Day</span></li></ul>"
        f"<ul><li>{sal}</li></ul><ul>{lev}</ul><ul><li> 3 years </li></ul>"
        f'{vac}<span class="text">99</span></div></body></html>'
    )
