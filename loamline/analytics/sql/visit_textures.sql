-- Each visit's commonest texture class.
SELECT event_name,
    translate(value_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz') AS texture
FROM soil_chemistry WHERE event_name <> 'TBD' AND parameter_dataset = 'texture'
GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY event_name ORDER BY count(*) DESC, texture) = 1
