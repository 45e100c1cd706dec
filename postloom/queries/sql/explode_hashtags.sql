-- uses: tag_uses
SELECT yymmdd, id, tag AS word FROM tag_uses
