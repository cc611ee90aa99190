-- Visits per search term, those with an order after a search for it, and those that end on one.
WITH visits AS (
  SELECT visitId, any_value(list_transform(hits, lambda h: h.page.pagePath)) AS pages FROM web_sessions GROUP BY visitId
), hit AS (
  SELECT visitId, pages, unnest(pages) AS page, generate_subscripts(pages, 1) AS pos FROM visits
), typed AS (
  SELECT *, list_filter(string_split(page[15:], '&'), lambda p: starts_with(p, 'q='))[1][3:] AS raw FROM hit WHERE starts_with(page, '/asearch.html?')
), terms AS (
  SELECT *, url_decode(replace(raw, '+', ' ')) AS term FROM typed WHERE raw <> ''
), per_visit AS (
  SELECT visitId, term, bool_or(list_contains(pages[pos + 1:], '/ordercompleted.html')) AS ordered, bool_or(pos = len(pages)) AS last FROM terms GROUP BY ALL
)
SELECT term, count(*) AS visits, count_if(ordered) AS orders, count_if(last) AS "left" FROM per_visit GROUP BY term
