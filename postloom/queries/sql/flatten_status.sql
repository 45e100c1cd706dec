-- uses: flat
SELECT seq, name, usertz, followers, friends, place, rtcnt, mess FROM flat
