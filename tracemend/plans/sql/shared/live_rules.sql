rules AS (SELECT * FROM fix_rules WHERE stage = 'live')
