-- Every element of every readable match response, typed.
SELECT * FROM decoded_matches
