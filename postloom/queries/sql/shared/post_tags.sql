-- uses: tag_uses, posts
SELECT * FROM (SELECT DISTINCT yymmdd, id, tag FROM tag_uses) JOIN posts USING (yymmdd, id)
