SELECT item_pos, address, subscribed, vars['timestamp'] AS vars_timestamp, vars['enteSelect'] AS "vars_enteSelect",
       vars['representative'] AS vars_representative, vars['message'] AS vars_message
FROM newsletter_members
