-- Each spelling of a category with its published form.
SELECT residence_category, title, count(*) AS row_count,
    count(*) OVER (PARTITION BY title) AS spelling_count
FROM ${shared/titled_residences}
GROUP BY residence_category, title
