SELECT main.* REPLACE (name AS run, name AS platform)
FROM ($_main_run) main, unnest(['ZARPIX', 'KOMELU', 'TRAVOQ', 'NUBEKO']) platforms(name)
