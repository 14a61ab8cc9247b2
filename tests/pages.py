"""HTML builders that mimic the job board's page layout. All content is synthetic test data."""

_FIELD_LABELS = {
    "location": "地區",
    "experience": "經歷",
    "education": "學歷",
    "salary": "薪資",
}


def page(body, title="職缺搜尋"):
    return f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{body}</body></html>"


CHALLENGE_PAGE = page("<p>checking</p>", title="Just a moment...")


def card(job_id, title="工程師", company=None, industry=None, tags=(), **fields):
    link = f'<a href="/job/{job_id}?from=list" data-gtm-joblist="職缺-職缺名稱">{title}</a>'
    parts = [f"<h2>{link}</h2>"]
    if company is not None:
        parts.append(f'<a data-gtm-joblist="職缺-公司名稱">{company}</a>')
    if industry is not None:
        parts.append(
            f'<span data-gtm-joblist="職缺-產業-連結"><a>{industry}</a></span>'
        )
    links = (
        f'<a data-gtm-joblist="職缺-{_FIELD_LABELS[k]}-篩選">{v}</a>'
        for k, v in fields.items()
    )
    parts.append(f'<div class="info-tags gap">{"".join(links)}</div>')
    parts.append(
        f'<div class="info-othertags">{"".join(f"<a>{t}</a>" for t in tags)}</div>'
    )
    return f'<div class="info-container">{"".join(parts)}</div>'


def dates(*texts):
    return "".join(f'<div class="col date-container">{text}</div>' for text in texts)


def render_list_row(label, content):
    header = f'<div class="list-row__head"><h3 class="h3">{label}</h3></div>'
    return f'<div class="list-row">{header}<div class="list-row__data">{content}</div></div>'


def detail(description, conditions="", requirements="", other=None):
    if other is not None:
        other_html = f'<div class="job-requirement-table__data"><p class="m-0 r3 w-100">{other}</p></div>'
        requirements += render_list_row("其他條件", other_html)
    return page(
        '<div class="job-description-table"><h2>工作內容</h2>'
        f'<p class="r3 job-description__content">{description}</p>{conditions}</div>'
        f'<div class="job-requirement-table">{requirements}</div>'
    )
