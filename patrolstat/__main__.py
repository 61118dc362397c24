from patrolstat.cli import main

main()
