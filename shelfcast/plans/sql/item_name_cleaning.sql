SELECT item_id, name AS stripped_name,
       if(tokens = [], '', array_to_string(tokens, ' ')) AS clean_name,
       tokens[1] AS first_token, len(tokens)::INT AS n_tokens
FROM item_words
