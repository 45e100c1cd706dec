-- uses: sentences
SELECT yymmdd, concat(id, chr(9), mess, chr(9), regexp_replace(hash, '[\t\r\n]', ' ', 'g'), chr(9), rtcnt) AS line
FROM sentences
