-- uses: tag_pairs
WITH RECURSIVE links AS (
    SELECT unnest([tag_a, tag_b]) AS here, unnest([tag_b, tag_a]) AS there
    FROM tag_pairs WHERE cnt * 20 >= cnt_a + cnt_b - cnt
), reached AS (
    SELECT tag, tag AS other FROM post_tags
    UNION
    SELECT tag, there FROM reached JOIN links ON other = here
)
SELECT tag, min(other) AS group_tag, count(*) AS group_size FROM reached GROUP BY tag
