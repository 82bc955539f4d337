-- Synthetic customers cycling the synthetic name, city and country lists, one per distinct customer id.
WITH n AS (SELECT count(DISTINCT id) AS c FROM customers),
lists AS (SELECT
    ['John', 'Jane', 'Michael', 'Sarah', 'David', 'Emily', 'Robert', 'Lisa', 'James', 'Maria', 'William', 'Jennifer',
     'Richard', 'Linda', 'Thomas', 'Patricia', 'Christopher', 'Barbara', 'Daniel', 'Elizabeth'] AS first_names,
    ['Smith', 'Johnson', 'Williams', 'Brown', 'Jones', 'Garcia', 'Miller', 'Davis', 'Rodriguez', 'Martinez',
     'Hernandez', 'Lopez', 'Gonzalez', 'Wilson', 'Anderson', 'Thomas', 'Taylor', 'Moore', 'Jackson', 'Martin'] AS last_names,
    ['Vilnius', 'Kaunas', 'Klaipeda', 'Siauliai', 'Panevezys', 'Alytus', 'Marijampole', 'Mazeikiai', 'Jonava', 'Utena',
     'Kedainiai', 'Telsiai', 'Visaginas', 'Taurage', 'Ukmerge', 'Plunge', 'Kretinga', 'Silute', 'Radviliskis',
     'Palanga'] AS cities,
    ['Lithuania', 'Latvia', 'Estonia', 'Poland', 'Germany', 'Sweden', 'Denmark', 'Finland', 'Norway',
     'Netherlands'] AS countries)
SELECT i AS id, first_names[1 + i % 20] AS first_name, last_names[1 + i % 20] AS last_name,
       'customer' || i || '@example.com' AS email,
       json_object('country', countries[1 + i % 10], 'city', cities[1 + i % 20],
                   'zip_code', CAST(10000 + i % 90000 AS INTEGER), 'phone', '+370' || (60000000 + i % 9999999))::VARCHAR AS details
FROM n, lists, range(1, n.c + 1) r(i)
